, events AS (
    SELECT DISTINCT event_id, repo_name, ref_name, old_id, new_id, pushed_at FROM ref_updates
    WHERE starts_with(ref_name, 'refs/tags/') AND regexp_full_match(ref_name, '.+@[0-9.]+')
      AND new_id <> '0000000000000000000000000000000000000000'
)
SELECT repo_name, ref_name, min_by(new_id, (pushed_at, event_id)) AS object_id, min(pushed_at) AS first_pushed_at,
       count(*) AS events
FROM events GROUP BY 1, 2
