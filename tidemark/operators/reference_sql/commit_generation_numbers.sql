, generations(repo_name, commit_hash, generation) USING KEY (repo_name, commit_hash) AS (
    SELECT repo_name, commit_hash, CAST(1 AS BIGINT) FROM commits
    UNION
    SELECT e.repo_name, e.child, max(g.generation) + 1
    FROM generations g
    JOIN edges e ON e.repo_name = g.repo_name AND e.parent = g.commit_hash
    JOIN recurring.generations cur ON cur.repo_name = e.repo_name AND cur.commit_hash = e.child
    GROUP BY e.repo_name, e.child, cur.generation
    HAVING max(g.generation) + 1 > cur.generation
)
SELECT repo_name, commit_hash, generation FROM generations
