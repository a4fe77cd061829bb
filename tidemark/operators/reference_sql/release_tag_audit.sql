, tags AS (
    SELECT r.repo_name, r.ref_name AS release_name, r.commit_hash, r.object_id,
           date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS release_timestamp
    FROM ref_rows r LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE r.is_release
)
SELECT repo_name, release_name, s.commit_hash AS stored_commit, t.commit_hash AS current_commit,
       CASE WHEN t.commit_hash IS NULL THEN 'deleted'
            WHEN t.release_timestamp IS NULL THEN 'unresolved'
            WHEN s.commit_hash IS NULL THEN 'new'
            WHEN s.commit_hash <> t.commit_hash THEN 'moved'
            WHEN s.object_id <> t.object_id OR s.release_timestamp <> t.release_timestamp THEN 'changed'
            ELSE 'same' END AS status
FROM stored_releases s FULL JOIN tags t USING (repo_name, release_name)
