, spine AS (
    SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT e.repo_name, s.month_start, strftime(s.month_start, '%B %Y') AS month_label,
       (SELECT CAST(sum(l.lead_days) // count(*) AS BIGINT) FROM lead l WHERE l.repo_name = e.repo_name
          AND CAST(date_trunc('month', l.release_timestamp) AS DATE) = s.month_start) AS average_lead_time
FROM exported e, spine s
