SELECT repo_name, CAST(date_trunc('month', author_ts) AS DATE) AS month_start,
       count(*) AS commits, count(*) FILTER (WHERE len(parents) >= 2) AS merge_commits,
       count(*) FILTER (WHERE len(parents) >= 2) / count(*) AS merge_share
FROM commits WHERE author_ts IS NOT NULL
GROUP BY 1, 2
