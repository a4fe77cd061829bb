, rules AS (
    SELECT 'repos' AS table_name, 'pk' AS rule, (SELECT count(*) - count(DISTINCT repo_name) FROM repo_registry) AS violations, 'error' AS severity
    UNION ALL SELECT 'repos', 'length', (SELECT count(*) FROM repo_registry WHERE length(repo_name) > 100), 'error'
    UNION ALL SELECT 'snapshots', 'pk', (SELECT count(*) - count(DISTINCT (repo_name, snapshot_id)) FROM stored_snapshots), 'error'
    UNION ALL SELECT 'snapshots', 'fk_repo', (SELECT count(*) FROM stored_snapshots s WHERE NOT EXISTS (SELECT 1 FROM repo_registry g WHERE g.repo_name = s.repo_name)), 'error'
    UNION ALL SELECT 'branches', 'pk', (SELECT count(*) - count(DISTINCT (repo_name, snapshot_id, branch_name)) FROM stored_branches), 'error'
    UNION ALL SELECT 'branches', 'fk_snapshot', (SELECT count(*) FROM stored_branches b WHERE NOT EXISTS (SELECT 1 FROM stored_snapshots s WHERE s.repo_name = b.repo_name AND s.snapshot_id = b.snapshot_id)), 'error'
    UNION ALL SELECT 'branches', 'length', (SELECT count(*) FROM stored_branches WHERE length(branch_name) > 100), 'error'
    UNION ALL SELECT 'releases', 'pk', (SELECT count(*) - count(DISTINCT (repo_name, release_name)) FROM stored_releases), 'error'
    UNION ALL SELECT 'releases', 'length', (SELECT count(*) FROM stored_releases WHERE length(release_name) > 100), 'error'
    UNION ALL SELECT 'releases', 'date_range', (SELECT count(*) FROM stored_releases WHERE release_timestamp < TIMESTAMP '1900-01-01' OR release_timestamp > TIMESTAMP '2079-06-06 23:59:00'), 'error'
    UNION ALL SELECT 'releases', 'fk_commit', (SELECT count(*) FROM stored_releases r WHERE NOT EXISTS (SELECT 1 FROM commit_log l WHERE l.repo_name = r.repo_name AND l.commit_hash = r.commit_hash)), 'warning'
    UNION ALL SELECT 'commits', 'date_range', (SELECT count(*) FROM commits WHERE author_ts < TIMESTAMP '1900-01-01' OR author_ts > TIMESTAMP '2079-06-06 23:59:00'), 'error'
    UNION ALL SELECT 'commits', 'not_null', (SELECT count(*) FROM commits WHERE author_ts IS NULL), 'error'
    UNION ALL SELECT 'commits', 'fk_parent', (SELECT count(*) FROM (SELECT DISTINCT repo_name, child, parent FROM links l WHERE l.parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo_name = l.repo_name AND c.commit_hash = l.parent))), 'warning'
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, severity FROM rules
