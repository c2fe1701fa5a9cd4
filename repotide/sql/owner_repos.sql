-- Stored repos with their stored owner's login.
SELECT DISTINCT u.login, r.repo_name, r.repo_id, r.has_issues
FROM raw_users u JOIN raw_repos r ON u.user_id = r.owner_id
