, ok_commits AS (
    SELECT * FROM attribution WHERE repo_name IN (SELECT repo_name FROM exported)
),
snaps AS (
    SELECT repo_name, row_number() OVER (ORDER BY repo_name) AS snapshot_id FROM exported
)
SELECT s.repo_name, CAST(s.snapshot_id AS BIGINT) AS snapshot_id,
       (SELECT count(*) FROM ref_rows r JOIN ok_commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.object_id
          WHERE r.is_branch AND r.repo_name = s.repo_name AND c.release_timestamp IS NOT NULL) AS active_branch_count,
       (SELECT count(*) FROM ref_rows r JOIN ok_commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.object_id
          WHERE r.is_branch AND r.repo_name = s.repo_name AND c.release_timestamp IS NULL) AS inactive_branch_count,
       (SELECT count(*) FROM ok_commits c WHERE c.repo_name = s.repo_name AND c.release_timestamp IS NULL) AS unreleased_commit_count,
       (SELECT count(*) FROM ok_commits c WHERE c.repo_name = s.repo_name AND c.release_timestamp IS NOT NULL) AS released_commit_count,
       (SELECT CAST(sum(l.lead_days) // count(*) AS BIGINT) FROM lead l WHERE l.repo_name = s.repo_name) AS average_lead_time
FROM snaps s
