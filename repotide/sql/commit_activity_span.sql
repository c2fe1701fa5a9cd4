-- First and last author instant per repo and the days between their UTC dates.
WITH e AS (
  SELECT repo_id, CAST(git_author_date AS TIMESTAMPTZ) AS instant
  FROM raw_commits
)
SELECT repo_id,
       min(instant) AS first_commit_at,
       max(instant) AS last_commit_at,
       CAST(date_diff('day', CAST(min(instant) AT TIME ZONE 'UTC' AS DATE),
                             CAST(max(instant) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS span_days
FROM e
GROUP BY repo_id
