-- Mart dim_repos: projection of the staged repos, one row per raw row.
SELECT repo_id,
       repo_name,
       owner_id,
       full_name,
       private,
       html_url,
       description,
       fork,
       CAST(created_at AS TIMESTAMPTZ) AS created_at,
       CAST(updated_at AS TIMESTAMPTZ) AS updated_at,
       CAST(pushed_at AS TIMESTAMPTZ) AS pushed_at,
       homepage,
       repo_size,
       stargazers_count,
       watchers_count,
       repo_language,
       has_issues,
       has_projects,
       has_downloads,
       has_wiki,
       has_discussions,
       forks_count,
       archived,
       disabled,
       open_issues_count,
       allow_forking,
       is_template,
       web_commit_signoff_required,
       has_pull_requests,
       pull_request_creation_policy,
       topics,
       visibility,
       forks,
       open_issues,
       watchers,
       default_branch,
       permissions_admin,
       permissions_maintain,
       permissions_push,
       permissions_triage,
       permissions_pull,
       license_key,
       license_name,
       license_spdx_id,
       license_node_id
FROM raw_repos
