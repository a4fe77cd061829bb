, fresh AS (
    SELECT r.repo_name, r.ref_name AS release_name,
           date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS release_timestamp
    FROM ref_rows r JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE r.is_release AND c.author_ts IS NOT NULL
),
merged AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT s.repo_name, s.release_name, s.release_timestamp FROM stored_releases s
    WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.repo_name = s.repo_name AND f.release_name = s.release_name)
),
spine AS (
    SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
)
SELECT m.repo_name, s.month_start, strftime(s.month_start, '%B %Y') AS month_label,
       (SELECT count(*) FROM merged x WHERE x.repo_name = m.repo_name
          AND CAST(date_trunc('month', x.release_timestamp) AS DATE) = s.month_start) AS release_count
FROM (SELECT DISTINCT repo_name FROM merged) m, spine s
