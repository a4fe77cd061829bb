SELECT repo_name,
       CAST(coalesce((SELECT max(snapshot_id) FROM stored_snapshots), 0) + row_number() OVER (ORDER BY repo_name) AS BIGINT) AS snapshot_id,
       TIMESTAMP '2026-12-01 00:00:00' AS snapshot_timestamp
FROM (SELECT DISTINCT repo_name FROM refs)
