SELECT repo_name, root_name AS release_name, count(*) AS commit_count, min(lead_days) AS min_lead_days,
       max(lead_days) AS max_lead_days, CAST(sum(lead_days) // count(*) AS BIGINT) AS average_lead_time
FROM lead GROUP BY 1, 2
