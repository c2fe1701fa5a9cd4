-- Commit rows and distinct contributors per repo and UTC day; undated rows left out.
WITH e AS (
  SELECT repo_id,
         CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN author_id IS NOT NULL THEN 'id:' || CAST(author_id AS VARCHAR)
              WHEN git_author_email IS NOT NULL THEN 'email:' || lower(git_author_email) END AS contributor
  FROM raw_commits
)
SELECT repo_id, day, count(*) AS n_commits, count(DISTINCT contributor) AS n_contributors
FROM e
WHERE day IS NOT NULL
GROUP BY repo_id, day
