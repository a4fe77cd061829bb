SELECT c.repo_name, c.commit_hash, c.author_ts, max(p.author_ts) AS max_parent_ts,
       CAST(date_diff('second', c.author_ts, max(p.author_ts)) AS BIGINT) AS skew_seconds
FROM commits c
JOIN links l ON l.repo_name = c.repo_name AND l.child = c.commit_hash
JOIN commits p ON p.repo_name = l.repo_name AND p.commit_hash = l.parent
WHERE c.author_ts IS NOT NULL AND p.author_ts > c.author_ts
GROUP BY c.repo_name, c.commit_hash, c.author_ts
