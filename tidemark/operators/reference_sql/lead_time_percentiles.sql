, ranked AS (
    SELECT repo_name, lead_days,
           row_number() OVER (PARTITION BY repo_name ORDER BY lead_days) AS pos,
           count(*) OVER (PARTITION BY repo_name) AS n
    FROM lead
)
SELECT repo_name, max(n) AS released_commits,
       max(lead_days) FILTER (WHERE pos = CAST(ceil(n * 50 / 100.0) AS BIGINT)) AS median_lead_days,
       max(lead_days) FILTER (WHERE pos = CAST(ceil(n * 90 / 100.0) AS BIGINT)) AS p90_lead_days
FROM ranked GROUP BY 1
