SELECT repo_name, commit_hash, min(author_ts) AS author_ts,
       list_sort(list_distinct(flatten(list(coalesce(parents, []))))) AS parents,
       count(*) AS raw_rows,
       CASE
         WHEN count(DISTINCT author_ts) > 1 OR (count(author_ts) > 0 AND count(author_ts) < count(*))
              OR count(DISTINCT list_sort(list_distinct(coalesce(parents, [])))) > 1 THEN 'conflict'
         WHEN min(author_ts) IS NULL THEN 'null_author'
         WHEN min(author_ts) < TIMESTAMP '1900-01-01 00:00:00' OR min(author_ts) > TIMESTAMP '2079-06-06 23:59:00' THEN 'out_of_range'
       END AS problem
FROM commit_log
GROUP BY repo_name, commit_hash
