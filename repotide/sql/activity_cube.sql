-- Activity by month, repo language and owner type, with every subtotal.
WITH owners AS (SELECT user_id, min(user_type) AS owner_type FROM raw_users GROUP BY user_id),
repos AS (
  SELECT r.*, o.owner_type
  FROM (SELECT repo_id, min(repo_language) AS repo_language, min(owner_id) AS owner_id FROM raw_repos GROUP BY repo_id) r
  LEFT JOIN owners o ON o.user_id = r.owner_id
),
facts AS (
  SELECT repo_id, CAST(date_trunc('month', CAST(git_author_date AS TIMESTAMPTZ)) AS DATE) AS month, sha, NULL AS issue_id,
         coalesce(CAST(author_id AS VARCHAR), lower(git_author_email) || ' mail') AS contributor
  FROM raw_commits
  UNION ALL SELECT repo_id, CAST(date_trunc('month', CAST(created_at AS TIMESTAMPTZ)) AS DATE), NULL, issue_id, NULL FROM raw_issues
)
SELECT grouping(month) = 0 AS by_month, grouping(repo_language) = 0 AS by_language, grouping(owner_type) = 0 AS by_owner_type,
       month, repo_language, owner_type, count(DISTINCT sha) AS n_commits, count(DISTINCT issue_id) AS n_issues,
       count(DISTINCT f.repo_id) AS n_repos, count(DISTINCT contributor) AS n_contributors
FROM facts f LEFT JOIN repos r ON r.repo_id = f.repo_id
GROUP BY CUBE (month, repo_language, owner_type) HAVING count(*) > 0
