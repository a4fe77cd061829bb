, events AS (
    SELECT DISTINCT event_id, repo_name, ref_name, old_id, new_id, pushed_at, CAST(pushed_at AS DATE) AS day FROM ref_updates
)
SELECT repo_name, day, count(*) AS pushes,
       count(*) FILTER (WHERE old_id = '0000000000000000000000000000000000000000') AS creates,
       count(*) FILTER (WHERE new_id = '0000000000000000000000000000000000000000') AS deletes,
       count(DISTINCT ref_name) AS refs_touched
FROM events GROUP BY 1, 2
