SELECT repo_name, commit_hash, count(*) AS raw_rows,
       (count(DISTINCT author_ts) <= 1 AND (count(author_ts) = 0 OR count(author_ts) = count(*))
        AND count(DISTINCT coalesce(parents, [])) = 1) AS identical,
       (count(DISTINCT author_ts) <= 1 AND (count(author_ts) = 0 OR count(author_ts) = count(*))
        AND count(DISTINCT list_sort(list_distinct(coalesce(parents, [])))) = 1) AS same_content
FROM commit_log
GROUP BY repo_name, commit_hash
HAVING count(*) >= 2
