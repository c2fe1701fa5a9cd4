-- Per-repo commit activity a stream keeps: rows, active UTC days, contributors, latest instant.
SELECT repo_id,
       count(*) AS total_commits,
       count(DISTINCT CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)) AS active_commit_days,
       count(DISTINCT CASE WHEN author_id IS NOT NULL THEN 'id:' || CAST(author_id AS VARCHAR)
                           WHEN git_author_email IS NOT NULL THEN 'email:' || lower(git_author_email) END)
         AS unique_contributors,
       max(CAST(git_author_date AS TIMESTAMPTZ)) AS last_commit_at
FROM raw_commits
GROUP BY repo_id
