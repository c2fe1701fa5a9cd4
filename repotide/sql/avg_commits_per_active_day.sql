-- Commit rows per distinct UTC day, per repo; NULL when no row is dated.
SELECT repo_id,
       count(*)::DOUBLE
         / NULLIF(count(DISTINCT CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)), 0)
         AS avg_commits_per_active_day
FROM raw_commits
GROUP BY repo_id
