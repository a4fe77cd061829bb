, undirected AS (
    SELECT repo_name, child AS a, parent AS b FROM edges UNION SELECT repo_name, parent, child FROM edges
),
islands(repo_name, commit_hash, island) USING KEY (repo_name, commit_hash) AS (
    SELECT repo_name, commit_hash, commit_hash FROM commits
    UNION
    SELECT u.repo_name, u.b, min(w.island)
    FROM islands w
    JOIN undirected u ON u.repo_name = w.repo_name AND u.a = w.commit_hash
    JOIN recurring.islands cur ON cur.repo_name = u.repo_name AND cur.commit_hash = u.b
    GROUP BY u.repo_name, u.b, cur.island
    HAVING min(w.island) < cur.island
)
SELECT repo_name, commit_hash, island FROM islands
