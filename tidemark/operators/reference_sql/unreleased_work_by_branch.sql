SELECT repo_name, root_name AS branch_name, count(*) AS unreleased_commits, min(commit_timestamp) AS oldest_commit_ts
FROM attribution WHERE release_timestamp IS NULL GROUP BY 1, 2
