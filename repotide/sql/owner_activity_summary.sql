-- Per repo owner: repos, commit and issue rows of its repos, open issues and distinct contributors.
WITH owned AS (
  SELECT DISTINCT owner_id, repo_id FROM raw_repos WHERE owner_id IS NOT NULL
), owners AS (
  SELECT user_id, min(login) AS owner_login FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id
), cc AS (
  SELECT repo_id, count(*) AS n FROM raw_commits GROUP BY repo_id
), ic AS (
  SELECT repo_id, count(*) AS n, count(*) FILTER (WHERE issue_state = 'open') AS n_open
  FROM raw_issues GROUP BY repo_id
), contrib AS (
  SELECT o.owner_id,
         count(DISTINCT CASE WHEN c.author_id IS NOT NULL THEN 'id:' || CAST(c.author_id AS VARCHAR)
                             WHEN c.git_author_email IS NOT NULL THEN 'email:' || lower(c.git_author_email) END)
           AS unique_contributors
  FROM owned o JOIN raw_commits c ON c.repo_id = o.repo_id
  GROUP BY o.owner_id
)
SELECT o.owner_id, w.owner_login,
       count(DISTINCT o.repo_id) AS n_repos,
       CAST(coalesce(sum(cc.n), 0) AS BIGINT) AS total_commits,
       CAST(coalesce(sum(ic.n), 0) AS BIGINT) AS total_issues,
       CAST(coalesce(sum(ic.n_open), 0) AS BIGINT) AS open_issues,
       CAST(coalesce(max(ct.unique_contributors), 0) AS BIGINT) AS unique_contributors
FROM owned o
LEFT JOIN cc ON cc.repo_id = o.repo_id
LEFT JOIN ic ON ic.repo_id = o.repo_id
LEFT JOIN owners w ON w.user_id = o.owner_id
LEFT JOIN contrib ct ON ct.owner_id = o.owner_id
GROUP BY o.owner_id, w.owner_login
