, fresh AS (
    SELECT r.repo_name, r.ref_name AS release_name,
           date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS release_timestamp, r.commit_hash, r.object_id
    FROM ref_rows r JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE r.is_release AND c.author_ts IS NOT NULL
)
SELECT * FROM fresh
UNION ALL
SELECT s.repo_name, s.release_name, s.release_timestamp, s.commit_hash, s.object_id FROM stored_releases s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.repo_name = s.repo_name AND f.release_name = s.release_name)
