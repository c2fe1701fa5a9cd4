-- Accounts and e-mails connected by the commits that name both; the smallest identity names the person.
WITH RECURSIVE
authored AS (
  SELECT 'id:' || author_id AS account, CASE WHEN trim(git_author_email) <> '' THEN 'email:' || lower(git_author_email) END AS email,
         sha, repo_id
  FROM raw_commits
),
pairs AS (
  SELECT account, email FROM authored
  UNION SELECT 'id:' || committer_id, CASE WHEN trim(git_committer_email) <> '' THEN 'email:' || lower(git_committer_email) END
  FROM raw_commits
),
identities AS (SELECT account AS identity FROM pairs WHERE account IS NOT NULL UNION SELECT email FROM pairs WHERE email IS NOT NULL),
links AS (
  SELECT account AS a, email AS b FROM pairs WHERE account IS NOT NULL AND email IS NOT NULL
  UNION SELECT email, account FROM pairs WHERE account IS NOT NULL AND email IS NOT NULL
),
reached AS (
  SELECT identity AS start, identity AS other FROM identities
  UNION SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.other
),
people AS (SELECT start AS identity, min(other) AS contributor_id, count(*) AS n_identities FROM reached GROUP BY start),
work AS (
  SELECT p.contributor_id, count(DISTINCT a.sha) AS n_commits, count(DISTINCT a.repo_id) AS n_repos
  FROM authored a JOIN people p ON p.identity = coalesce(a.account, a.email) GROUP BY p.contributor_id
)
SELECT identity, contributor_id, n_identities, coalesce(n_commits, 0) AS n_commits, coalesce(n_repos, 0) AS n_repos
FROM people LEFT JOIN work USING (contributor_id)
