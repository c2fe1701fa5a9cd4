-- Repos connected by shared shas; the smallest repo of a family names it.
WITH RECURSIVE
held AS (SELECT DISTINCT repo_id, sha FROM raw_commits),
first AS (SELECT sha, min(repo_id) AS repo_id FROM held GROUP BY sha),
links AS (
  SELECT DISTINCT h.repo_id AS a, f.repo_id AS b FROM held h JOIN first f USING (sha)
  UNION SELECT f.repo_id, h.repo_id FROM held h JOIN first f USING (sha)
),
reached AS (
  SELECT DISTINCT repo_id AS start, repo_id AS repo FROM held
  UNION SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.repo
),
family AS (SELECT start AS repo_id, min(repo) AS family_id FROM reached GROUP BY start)
SELECT f.repo_id, f.family_id, s.family_repos, s.family_commits
FROM family f JOIN (
  SELECT family_id, count(DISTINCT repo_id) AS family_repos, count(DISTINCT sha) AS family_commits
  FROM family JOIN held USING (repo_id) GROUP BY family_id
) s USING (family_id)
