-- Distinct UTC days of the author date per repo; 0 when no row is dated.
SELECT repo_id,
       count(DISTINCT CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)) AS active_commit_days
FROM raw_commits
GROUP BY repo_id
