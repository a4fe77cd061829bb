, firsts AS (
    SELECT repo_name, commit_hash, min(parents[1]) AS first_parent FROM commit_log GROUP BY 1, 2
),
tips AS (
    SELECT repo_name, object_id AS commit_hash FROM refs
    WHERE ref_name IN ('refs/heads/main', 'refs/heads/master')
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY ref_name = 'refs/heads/main' DESC) = 1
),
line AS (
    SELECT t.repo_name, t.commit_hash, 0 AS depth FROM tips t
    JOIN commits c ON c.repo_name = t.repo_name AND c.commit_hash = t.commit_hash
    UNION ALL
    SELECT l.repo_name, f.first_parent, l.depth + 1 FROM line l
    JOIN firsts f ON f.repo_name = l.repo_name AND f.commit_hash = l.commit_hash
    JOIN commits c ON c.repo_name = f.repo_name AND c.commit_hash = f.first_parent
    WHERE f.first_parent <> l.commit_hash
)
SELECT repo_name, commit_hash, CAST(depth AS BIGINT) AS depth FROM line
