-- Per repo and UTC month: active contributors and those already active in an earlier month.
WITH e AS (
  SELECT repo_id,
         date_trunc('month', CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)) AS month,
         CASE WHEN author_id IS NOT NULL THEN 'id:' || CAST(author_id AS VARCHAR)
              WHEN git_author_email IS NOT NULL THEN 'email:' || lower(git_author_email) END AS contributor
  FROM raw_commits
), triples AS (
  SELECT DISTINCT repo_id, CAST(month AS DATE) AS month, contributor FROM e
  WHERE month IS NOT NULL AND contributor IS NOT NULL
), firsts AS (
  SELECT repo_id, contributor, min(month) AS first_month FROM triples GROUP BY repo_id, contributor
)
SELECT t.repo_id, t.month, count(*) AS active_contributors,
       count(*) FILTER (WHERE f.first_month < t.month) AS returning_contributors
FROM triples t JOIN firsts f ON f.repo_id IS NOT DISTINCT FROM t.repo_id AND f.contributor = t.contributor
GROUP BY t.repo_id, t.month
