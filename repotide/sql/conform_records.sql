-- Payload keys no raw column comes from, per resource, with the records holding each.
WITH d AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM d),
ok AS (
  SELECT * FROM c
  WHERE status = 200 AND ((resource = 'user' AND json_type(js) = 'OBJECT')
     OR (resource <> 'user' AND json_type(js) = 'ARRAY' AND json_array_length(js) > 0))
),
rec AS (
  SELECT run_id, stage, resource, login, repo_name, page, per_page, fetched_at, landed_at,
         CAST(CASE WHEN resource = 'user' THEN 1 ELSE (page - 1) * per_page + i + 1 END AS INTEGER) AS ordinal,
         CASE WHEN resource = 'user' THEN CAST(js AS JSON) ELSE json_extract(js, '$[' || i || ']') END AS rj
  FROM (SELECT *, unnest(range(CAST(CASE WHEN resource = 'user' THEN 1 ELSE json_array_length(js) END AS BIGINT))) AS i FROM ok)
),
keyed AS (
  SELECT resource, unnest(list_distinct(json_keys(rj))) AS key_name,
         CASE resource
           WHEN 'commits' THEN ['author', 'author_id', 'author_login', 'author_site_admin', 'author_type', 'author_user_view_type', 'comment_count', 'comments_url', 'commit', 'committer', 'committer_id', 'committer_login', 'committer_site_admin', 'committer_type', 'committer_user_view_type', 'git_author_date', 'git_author_email', 'git_author_name', 'git_committer_date', 'git_committer_email', 'git_committer_name', 'html_url', 'message', 'node_id', 'parent_shas', 'parents', 'repo_id', 'sha', 'tree_sha', 'tree_url', 'url', 'verification_payload', 'verification_reason', 'verification_signature', 'verified', 'verified_at']
           WHEN 'issues' THEN ['active_lock_reason', 'assignee', 'assignee_id', 'assignee_login', 'assignee_site_admin', 'assignee_type', 'assignees', 'assignees_json', 'author_association', 'body', 'closed_at', 'closed_by', 'closed_by_id', 'closed_by_login', 'closed_by_site_admin', 'closed_by_type', 'comments', 'comments_url', 'created_at', 'draft', 'events_url', 'html_url', 'id', 'issue_dependencies_summary', 'issue_dependencies_summary_blocked_by', 'issue_dependencies_summary_blocking', 'issue_dependencies_summary_total_blocked_by', 'issue_dependencies_summary_total_blocking', 'labels', 'labels_json', 'labels_url', 'locked', 'milestone', 'milestone_json', 'node_id', 'number', 'performed_via_github_app', 'pinned_comment', 'pull_request', 'reaction_confused', 'reaction_eyes', 'reaction_heart', 'reaction_hooray', 'reaction_laugh', 'reaction_minus', 'reaction_plus', 'reaction_rocket', 'reaction_total_count', 'reactions', 'repo_id', 'repository_url', 'state', 'state_reason', 'sub_issues_summary', 'sub_issues_summary_completed', 'sub_issues_summary_percent_completed', 'sub_issues_summary_total', 'timeline_url', 'title', 'type', 'updated_at', 'url', 'user', 'user_id']
           WHEN 'repos' THEN ['allow_forking', 'archive_url', 'archived', 'assignees_url', 'blobs_url', 'branches_url', 'clone_url', 'collaborators_url', 'comments_url', 'commits_url', 'compare_url', 'contents_url', 'contributors_url', 'created_at', 'default_branch', 'deployments_url', 'description', 'disabled', 'downloads_url', 'events_url', 'fork', 'forks', 'forks_count', 'forks_url', 'full_name', 'git_commits_url', 'git_refs_url', 'git_tags_url', 'git_url', 'has_discussions', 'has_downloads', 'has_issues', 'has_pages', 'has_projects', 'has_pull_requests', 'has_wiki', 'homepage', 'hooks_url', 'html_url', 'id', 'is_template', 'issue_comment_url', 'issue_events_url', 'issues_url', 'keys_url', 'labels_url', 'language', 'languages_url', 'license', 'license_key', 'license_name', 'license_node_id', 'license_spdx_id', 'license_url', 'merges_url', 'milestones_url', 'mirror_url', 'name', 'node_id', 'notifications_url', 'open_issues', 'open_issues_count', 'owner', 'owner_id', 'permissions', 'permissions_admin', 'permissions_maintain', 'permissions_pull', 'permissions_push', 'permissions_triage', 'private', 'pull_request_creation_policy', 'pulls_url', 'pushed_at', 'releases_url', 'size', 'ssh_url', 'stargazers_count', 'stargazers_url', 'statuses_url', 'subscribers_url', 'subscription_url', 'svn_url', 'tags_url', 'teams_url', 'topics', 'trees_url', 'updated_at', 'url', 'visibility', 'watchers', 'watchers_count', 'web_commit_signoff_required']
           WHEN 'user' THEN ['avatar_url', 'bio', 'blog', 'company', 'created_at', 'email', 'events_url', 'followers', 'followers_url', 'following', 'following_url', 'gists_url', 'gravatar_id', 'hireable', 'html_url', 'id', 'location', 'login', 'name', 'node_id', 'organizations_url', 'public_gists', 'public_repos', 'received_events_url', 'repos_url', 'site_admin', 'starred_url', 'subscriptions_url', 'twitter_username', 'type', 'updated_at', 'url', 'user_view_type']
           WHEN 'user_list' THEN ['avatar_url', 'bio', 'blog', 'company', 'created_at', 'email', 'events_url', 'followers', 'followers_url', 'following', 'following_url', 'gists_url', 'gravatar_id', 'hireable', 'html_url', 'id', 'location', 'login', 'name', 'node_id', 'organizations_url', 'public_gists', 'public_repos', 'received_events_url', 'repos_url', 'site_admin', 'starred_url', 'subscriptions_url', 'twitter_username', 'type', 'updated_at', 'url', 'user_view_type']
         END AS known
  FROM rec WHERE json_type(rj) = 'OBJECT'
)
SELECT resource, key_name, count(*) AS n_records FROM keyed
WHERE NOT list_contains(known, key_name)
GROUP BY resource, key_name
