SELECT c.repo_name, c.commit_hash, c.author_ts FROM commits c
WHERE NOT EXISTS (SELECT 1 FROM attribution a WHERE a.repo_name = c.repo_name AND a.commit_hash = c.commit_hash)
