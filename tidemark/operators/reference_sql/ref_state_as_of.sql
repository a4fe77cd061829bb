, latest AS (
    SELECT repo_name, ref_name, max_by(new_id, (pushed_at, event_id)) AS new_id,
           max(pushed_at) AS pushed_at, max_by(event_id, (pushed_at, event_id)) AS event_id
    FROM ref_updates WHERE pushed_at <= TIMESTAMP '2026-09-01 00:00:00' GROUP BY 1, 2
)
SELECT repo_name, ref_name, new_id AS object_id, pushed_at, event_id FROM latest
WHERE new_id <> '0000000000000000000000000000000000000000'
