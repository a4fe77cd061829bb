, fresh_releases AS (
    SELECT r.repo_name, r.ref_name AS release_name FROM ref_rows r
    JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE r.is_release AND c.author_ts IS NOT NULL AND r.repo_name IN (SELECT repo_name FROM exported)
),
state_counts AS (
    SELECT 'repos' AS table_name, (SELECT count(*) FROM exported) AS rows
    UNION ALL SELECT 'snapshots', (SELECT count(*) FROM exported)
    UNION ALL SELECT 'branches', (SELECT count(*) FROM ref_rows WHERE is_branch AND repo_name IN (SELECT repo_name FROM exported))
    UNION ALL SELECT 'releases', (SELECT count(*) FROM fresh_releases)
    UNION ALL SELECT 'commits', (SELECT count(*) FROM attribution WHERE repo_name IN (SELECT repo_name FROM exported))
    UNION ALL SELECT 'commits_parent_child', (SELECT count(*) FROM links l JOIN attribution a ON a.repo_name = l.repo_name AND a.commit_hash = l.child
                                          WHERE l.parent IS NOT NULL AND a.repo_name IN (SELECT repo_name FROM exported))
    UNION ALL SELECT 'failed_repos', (SELECT count(*) FROM failed)
)
SELECT table_name, CAST(rows AS BIGINT) AS rows FROM state_counts
