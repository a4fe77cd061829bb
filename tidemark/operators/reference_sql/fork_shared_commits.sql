, sets AS (SELECT DISTINCT repo_name, commit_hash FROM commit_log),
sizes AS (SELECT repo_name, count(*) AS size FROM sets GROUP BY 1),
shared AS (
    SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_commits
    FROM sets a JOIN sets b ON a.commit_hash = b.commit_hash AND a.repo_name < b.repo_name
    GROUP BY 1, 2
)
SELECT s.repo_a, s.repo_b, s.shared_commits, s.shared_commits / (x.size + y.size - s.shared_commits) AS jaccard
FROM shared s JOIN sizes x ON x.repo_name = s.repo_a JOIN sizes y ON y.repo_name = s.repo_b
