SELECT l.repo_name, l.child AS commit_child_hash, l.parent AS commit_parent_hash
FROM links l JOIN attribution a ON a.repo_name = l.repo_name AND a.commit_hash = l.child
WHERE l.parent IS NOT NULL
