, own AS (
    SELECT * FROM attribution WHERE repo_name = 'core/monorepo' AND repo_name IN (SELECT repo_name FROM exported)
),
own_lead AS (
    SELECT * FROM lead WHERE repo_name IN (SELECT repo_name FROM own)
),
heads AS (
    SELECT DISTINCT b.branch_name, b.commit_hash, o.release_timestamp
    FROM stored_branches b JOIN own o ON o.repo_name = b.repo_name AND o.commit_hash = b.commit_hash
    WHERE b.snapshot_id = (SELECT max(snapshot_id) FROM stored_snapshots WHERE repo_name = 'core/monorepo')
),
months AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS month_start
)
SELECT 'active_branch_count' AS report, '' AS period, count(release_timestamp) AS value FROM heads
UNION ALL SELECT 'inactive_branch_count', '', count(*) - count(release_timestamp) FROM heads
UNION ALL SELECT 'unreleased_commit_count', '', count(*) - count(release_timestamp) FROM own
UNION ALL SELECT 'commit_count', CAST(month(release_timestamp) AS VARCHAR), count(*) FROM own_lead GROUP BY 2
UNION ALL SELECT 'average_lead_time', CAST(month(release_timestamp) AS VARCHAR),
                 CAST(trunc(sum(lead_days) / count(*)) AS BIGINT) FROM own_lead GROUP BY 2
UNION ALL SELECT 'monthly_released_commits', strftime(m.month_start, '%B %Y'), count(l.commit_hash)
          FROM months m LEFT JOIN own_lead l ON date_trunc('month', l.release_timestamp) = m.month_start GROUP BY 2
