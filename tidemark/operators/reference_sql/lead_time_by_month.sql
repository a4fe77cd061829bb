SELECT repo_name, CAST(month(release_timestamp) AS BIGINT) AS month, count(*) AS commit_count,
       CAST(sum(lead_days) // count(*) AS BIGINT) AS average_lead_time
FROM lead GROUP BY 1, 2
