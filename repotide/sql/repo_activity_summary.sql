-- One row per stored repo: owner login plus commit and issue activity, zeros for inactive repos.
WITH repos AS (
  SELECT repo_id, min(repo_name) AS repo_name, min(owner_id) AS owner_id FROM raw_repos GROUP BY repo_id
), owners AS (
  SELECT user_id, min(login) AS owner_login FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id
), e AS (
  SELECT repo_id, CAST(git_author_date AS TIMESTAMPTZ) AS instant,
         CAST(CAST(git_author_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN author_id IS NOT NULL THEN 'id:' || CAST(author_id AS VARCHAR)
              WHEN git_author_email IS NOT NULL THEN 'email:' || lower(git_author_email) END AS contributor
  FROM raw_commits
), c AS (
  SELECT repo_id, count(*) AS total_commits, count(DISTINCT day) AS active_commit_days,
         count(*)::DOUBLE / NULLIF(count(DISTINCT day), 0) AS avg_commits_per_active_day,
         count(DISTINCT contributor) AS unique_contributors,
         min(instant) AS first_commit_at, max(instant) AS last_commit_at,
         CAST(date_diff('day', min(day), max(day)) AS INTEGER) AS span_days
  FROM e GROUP BY repo_id
), i AS (
  SELECT repo_id, count(*) AS total_issues,
         count(*) FILTER (WHERE issue_state = 'open') AS open_issues,
         count(*) FILTER (WHERE issue_state = 'closed') AS closed_issues,
         coalesce(sum(issue_comments), 0) AS total_comments, avg(issue_comments) AS avg_comments,
         coalesce(sum(reaction_total_count), 0) AS total_reactions, avg(reaction_total_count) AS avg_reactions
  FROM raw_issues GROUP BY repo_id
)
SELECT r.repo_id, r.repo_name, r.owner_id, o.owner_login,
       CAST(coalesce(c.total_commits, 0) AS BIGINT) AS total_commits,
       CAST(coalesce(c.active_commit_days, 0) AS BIGINT) AS active_commit_days,
       c.avg_commits_per_active_day,
       CAST(coalesce(c.unique_contributors, 0) AS BIGINT) AS unique_contributors,
       c.first_commit_at, c.last_commit_at, c.span_days,
       CAST(coalesce(i.total_issues, 0) AS BIGINT) AS total_issues,
       CAST(coalesce(i.open_issues, 0) AS BIGINT) AS open_issues,
       CAST(coalesce(i.closed_issues, 0) AS BIGINT) AS closed_issues,
       CAST(coalesce(i.total_comments, 0) AS BIGINT) AS total_comments,
       i.avg_comments,
       CAST(coalesce(i.total_reactions, 0) AS BIGINT) AS total_reactions,
       i.avg_reactions
FROM repos r
LEFT JOIN owners o ON o.user_id = r.owner_id
LEFT JOIN c ON c.repo_id = r.repo_id
LEFT JOIN i ON i.repo_id = r.repo_id
