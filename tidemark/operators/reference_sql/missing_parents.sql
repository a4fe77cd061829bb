SELECT DISTINCT l.repo_name, l.child AS commit_hash, l.parent AS parent_hash
FROM links l
WHERE l.parent IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo_name = l.repo_name AND c.commit_hash = l.parent)
