SELECT r.repo_name, r.ref_name AS release_name,
       date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS release_timestamp,
       r.commit_hash, r.object_id
FROM ref_rows r LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
WHERE r.is_release
