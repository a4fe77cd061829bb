, rel AS (
    SELECT repo_name, root_name AS release_name, root_rank,
           date_trunc('minute', author_ts + INTERVAL 30 SECOND) AS release_timestamp
    FROM roots WHERE is_release
)
SELECT a.repo_name, a.release_name, a.release_timestamp, b.release_name AS previous_release,
       CAST(date_diff('day', CAST(b.release_timestamp AS DATE), CAST(a.release_timestamp AS DATE)) AS BIGINT) AS days_since_previous
FROM rel a LEFT JOIN rel b ON b.repo_name = a.repo_name AND b.root_rank = a.root_rank - 1
