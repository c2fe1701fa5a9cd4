-- Parents that a repo's commits name but that are not stored under it.
WITH named AS (SELECT repo_id, sha, unnest(parent_shas) AS missing_sha FROM raw_commits)
SELECT n.repo_id, n.missing_sha, count(DISTINCT n.sha) AS n_children,
       n.missing_sha IN (SELECT sha FROM raw_commits WHERE sha IS NOT NULL) AS stored_elsewhere
FROM named n
WHERE n.missing_sha IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_commits c WHERE c.repo_id IS NOT DISTINCT FROM n.repo_id AND c.sha = n.missing_sha)
GROUP BY n.repo_id, n.missing_sha
