-- Shared definitions: collapsed commits, in-log parent edges, classified refs,
-- walk roots, the first-release attribution (by full ancestor closure) and
-- lead times. Query files append CTEs (starting with a comma) and a SELECT.
WITH RECURSIVE
commits AS (
    SELECT repo_name, commit_hash,
           min(author_ts) AS author_ts,
           list_sort(list_distinct(flatten(list(coalesce(parents, []))))) AS parents,
           count(*) AS raw_rows
    FROM commit_log
    GROUP BY repo_name, commit_hash
),
links AS (
    SELECT DISTINCT repo_name, commit_hash AS child, unnest(parents) AS parent FROM commits
),
edges AS (
    SELECT l.repo_name, l.child, l.parent
    FROM links l JOIN commits p ON p.repo_name = l.repo_name AND p.commit_hash = l.parent
    WHERE l.child <> l.parent
),
ref_rows AS (
    SELECT repo_name, ref_name, object_id, peeled_id,
           coalesce(peeled_id, object_id) AS commit_hash,
           starts_with(ref_name, 'refs/heads/') AS is_branch,
           starts_with(ref_name, 'refs/tags/') AS is_tag,
           starts_with(ref_name, 'refs/tags/') AND regexp_full_match(ref_name, '.+@[0-9.]+') AS is_release
    FROM refs
),
roots AS (
    SELECT r.repo_name, r.ref_name AS root_name, r.commit_hash, c.author_ts, r.is_release,
           row_number() OVER (PARTITION BY r.repo_name ORDER BY r.is_release DESC, c.author_ts, r.ref_name) AS root_rank
    FROM ref_rows r JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE (r.is_release OR r.is_branch) AND c.author_ts IS NOT NULL
),
reach AS (
    SELECT repo_name, commit_hash, root_rank FROM roots
    UNION
    SELECT e.repo_name, e.parent, r.root_rank
    FROM reach r JOIN edges e ON e.repo_name = r.repo_name AND e.child = r.commit_hash
),
attribution AS (
    SELECT w.repo_name, w.commit_hash,
           date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS commit_timestamp,
           CASE WHEN r.is_release THEN date_trunc('minute', r.author_ts + INTERVAL 30 SECOND) END AS release_timestamp,
           r.root_name
    FROM (SELECT repo_name, commit_hash, min(root_rank) AS root_rank FROM reach GROUP BY 1, 2) w
    JOIN commits c ON c.repo_name = w.repo_name AND c.commit_hash = w.commit_hash
    JOIN roots r ON r.repo_name = w.repo_name AND r.root_rank = w.root_rank
),
lead AS (
    SELECT *, CAST(date_diff('day', CAST(commit_timestamp AS DATE), CAST(release_timestamp AS DATE)) AS BIGINT) AS lead_days
    FROM attribution
    WHERE release_timestamp IS NOT NULL AND commit_timestamp IS NOT NULL
),
failed AS (
    SELECT DISTINCT r.repo_name
    FROM ref_rows r LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE (r.is_release OR r.is_branch) AND c.author_ts IS NULL
    UNION
    SELECT DISTINCT repo_name FROM attribution WHERE commit_timestamp IS NULL
),
exported AS (
    SELECT repo_name FROM (SELECT repo_name FROM commit_log UNION SELECT repo_name FROM refs)
    WHERE repo_name NOT IN (SELECT repo_name FROM failed)
)
