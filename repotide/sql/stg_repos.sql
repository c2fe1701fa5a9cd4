-- Staging view of repos: raw columns in order, timestamps cast to instants.
SELECT repo_id,
       node_id,
       repo_name,
       full_name,
       private,
       html_url,
       description,
       fork,
       url,
       forks_url,
       keys_url,
       collaborators_url,
       teams_url,
       hooks_url,
       issue_events_url,
       events_url,
       assignees_url,
       branches_url,
       tags_url,
       blobs_url,
       git_tags_url,
       git_refs_url,
       trees_url,
       statuses_url,
       languages_url,
       stargazers_url,
       contributors_url,
       subscribers_url,
       subscription_url,
       commits_url,
       git_commits_url,
       comments_url,
       issue_comment_url,
       contents_url,
       compare_url,
       merges_url,
       archive_url,
       downloads_url,
       issues_url,
       pulls_url,
       milestones_url,
       notifications_url,
       labels_url,
       releases_url,
       deployments_url,
       CAST(created_at AS TIMESTAMPTZ) AS created_at,
       CAST(updated_at AS TIMESTAMPTZ) AS updated_at,
       CAST(pushed_at AS TIMESTAMPTZ) AS pushed_at,
       git_url,
       ssh_url,
       clone_url,
       svn_url,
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
       mirror_url,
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
       owner_id,
       permissions_admin,
       permissions_maintain,
       permissions_push,
       permissions_triage,
       permissions_pull,
       license_key,
       license_name,
       license_spdx_id,
       license_url,
       license_node_id
FROM raw_repos
