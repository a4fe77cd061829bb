, spine AS (
    SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT e.repo_name, s.month_start, strftime(s.month_start, '%B %Y') AS month_label,
       (SELECT count(*) FROM attribution a WHERE a.repo_name = e.repo_name AND a.release_timestamp IS NOT NULL
          AND CAST(date_trunc('month', a.release_timestamp) AS DATE) = s.month_start) AS commit_count
FROM exported e, spine s
