-- Every landed repo record flattened to the raw repo columns, with its request context.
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
)
SELECT r.run_id, r.stage, r.login AS requested_login, r.ordinal,
       TRY_CAST(((r.rj->'id')->>'$') AS BIGINT) AS repo_id,
       CASE WHEN json_type((r.rj->'node_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'node_id')) = 'VARCHAR' THEN ((r.rj->'node_id')->>'$') ELSE CAST((r.rj->'node_id') AS VARCHAR) END AS node_id,
       CASE WHEN json_type((r.rj->'name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'name')) = 'VARCHAR' THEN ((r.rj->'name')->>'$') ELSE CAST((r.rj->'name') AS VARCHAR) END AS repo_name,
       CASE WHEN json_type((r.rj->'full_name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'full_name')) = 'VARCHAR' THEN ((r.rj->'full_name')->>'$') ELSE CAST((r.rj->'full_name') AS VARCHAR) END AS full_name,
       TRY_CAST(((r.rj->'private')->>'$') AS BOOLEAN) AS private,
       CASE WHEN json_type((r.rj->'html_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'html_url')) = 'VARCHAR' THEN ((r.rj->'html_url')->>'$') ELSE CAST((r.rj->'html_url') AS VARCHAR) END AS html_url,
       CASE WHEN json_type((r.rj->'description')) = 'NULL' THEN NULL WHEN json_type((r.rj->'description')) = 'VARCHAR' THEN ((r.rj->'description')->>'$') ELSE CAST((r.rj->'description') AS VARCHAR) END AS description,
       TRY_CAST(((r.rj->'fork')->>'$') AS BOOLEAN) AS fork,
       CASE WHEN json_type((r.rj->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'url')) = 'VARCHAR' THEN ((r.rj->'url')->>'$') ELSE CAST((r.rj->'url') AS VARCHAR) END AS url,
       CASE WHEN json_type((r.rj->'forks_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'forks_url')) = 'VARCHAR' THEN ((r.rj->'forks_url')->>'$') ELSE CAST((r.rj->'forks_url') AS VARCHAR) END AS forks_url,
       CASE WHEN json_type((r.rj->'keys_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'keys_url')) = 'VARCHAR' THEN ((r.rj->'keys_url')->>'$') ELSE CAST((r.rj->'keys_url') AS VARCHAR) END AS keys_url,
       CASE WHEN json_type((r.rj->'collaborators_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'collaborators_url')) = 'VARCHAR' THEN ((r.rj->'collaborators_url')->>'$') ELSE CAST((r.rj->'collaborators_url') AS VARCHAR) END AS collaborators_url,
       CASE WHEN json_type((r.rj->'teams_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'teams_url')) = 'VARCHAR' THEN ((r.rj->'teams_url')->>'$') ELSE CAST((r.rj->'teams_url') AS VARCHAR) END AS teams_url,
       CASE WHEN json_type((r.rj->'hooks_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'hooks_url')) = 'VARCHAR' THEN ((r.rj->'hooks_url')->>'$') ELSE CAST((r.rj->'hooks_url') AS VARCHAR) END AS hooks_url,
       CASE WHEN json_type((r.rj->'issue_events_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'issue_events_url')) = 'VARCHAR' THEN ((r.rj->'issue_events_url')->>'$') ELSE CAST((r.rj->'issue_events_url') AS VARCHAR) END AS issue_events_url,
       CASE WHEN json_type((r.rj->'events_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'events_url')) = 'VARCHAR' THEN ((r.rj->'events_url')->>'$') ELSE CAST((r.rj->'events_url') AS VARCHAR) END AS events_url,
       CASE WHEN json_type((r.rj->'assignees_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'assignees_url')) = 'VARCHAR' THEN ((r.rj->'assignees_url')->>'$') ELSE CAST((r.rj->'assignees_url') AS VARCHAR) END AS assignees_url,
       CASE WHEN json_type((r.rj->'branches_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'branches_url')) = 'VARCHAR' THEN ((r.rj->'branches_url')->>'$') ELSE CAST((r.rj->'branches_url') AS VARCHAR) END AS branches_url,
       CASE WHEN json_type((r.rj->'tags_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'tags_url')) = 'VARCHAR' THEN ((r.rj->'tags_url')->>'$') ELSE CAST((r.rj->'tags_url') AS VARCHAR) END AS tags_url,
       CASE WHEN json_type((r.rj->'blobs_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'blobs_url')) = 'VARCHAR' THEN ((r.rj->'blobs_url')->>'$') ELSE CAST((r.rj->'blobs_url') AS VARCHAR) END AS blobs_url,
       CASE WHEN json_type((r.rj->'git_tags_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'git_tags_url')) = 'VARCHAR' THEN ((r.rj->'git_tags_url')->>'$') ELSE CAST((r.rj->'git_tags_url') AS VARCHAR) END AS git_tags_url,
       CASE WHEN json_type((r.rj->'git_refs_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'git_refs_url')) = 'VARCHAR' THEN ((r.rj->'git_refs_url')->>'$') ELSE CAST((r.rj->'git_refs_url') AS VARCHAR) END AS git_refs_url,
       CASE WHEN json_type((r.rj->'trees_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'trees_url')) = 'VARCHAR' THEN ((r.rj->'trees_url')->>'$') ELSE CAST((r.rj->'trees_url') AS VARCHAR) END AS trees_url,
       CASE WHEN json_type((r.rj->'statuses_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'statuses_url')) = 'VARCHAR' THEN ((r.rj->'statuses_url')->>'$') ELSE CAST((r.rj->'statuses_url') AS VARCHAR) END AS statuses_url,
       CASE WHEN json_type((r.rj->'languages_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'languages_url')) = 'VARCHAR' THEN ((r.rj->'languages_url')->>'$') ELSE CAST((r.rj->'languages_url') AS VARCHAR) END AS languages_url,
       CASE WHEN json_type((r.rj->'stargazers_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'stargazers_url')) = 'VARCHAR' THEN ((r.rj->'stargazers_url')->>'$') ELSE CAST((r.rj->'stargazers_url') AS VARCHAR) END AS stargazers_url,
       CASE WHEN json_type((r.rj->'contributors_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'contributors_url')) = 'VARCHAR' THEN ((r.rj->'contributors_url')->>'$') ELSE CAST((r.rj->'contributors_url') AS VARCHAR) END AS contributors_url,
       CASE WHEN json_type((r.rj->'subscribers_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'subscribers_url')) = 'VARCHAR' THEN ((r.rj->'subscribers_url')->>'$') ELSE CAST((r.rj->'subscribers_url') AS VARCHAR) END AS subscribers_url,
       CASE WHEN json_type((r.rj->'subscription_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'subscription_url')) = 'VARCHAR' THEN ((r.rj->'subscription_url')->>'$') ELSE CAST((r.rj->'subscription_url') AS VARCHAR) END AS subscription_url,
       CASE WHEN json_type((r.rj->'commits_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commits_url')) = 'VARCHAR' THEN ((r.rj->'commits_url')->>'$') ELSE CAST((r.rj->'commits_url') AS VARCHAR) END AS commits_url,
       CASE WHEN json_type((r.rj->'git_commits_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'git_commits_url')) = 'VARCHAR' THEN ((r.rj->'git_commits_url')->>'$') ELSE CAST((r.rj->'git_commits_url') AS VARCHAR) END AS git_commits_url,
       CASE WHEN json_type((r.rj->'comments_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'comments_url')) = 'VARCHAR' THEN ((r.rj->'comments_url')->>'$') ELSE CAST((r.rj->'comments_url') AS VARCHAR) END AS comments_url,
       CASE WHEN json_type((r.rj->'issue_comment_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'issue_comment_url')) = 'VARCHAR' THEN ((r.rj->'issue_comment_url')->>'$') ELSE CAST((r.rj->'issue_comment_url') AS VARCHAR) END AS issue_comment_url,
       CASE WHEN json_type((r.rj->'contents_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'contents_url')) = 'VARCHAR' THEN ((r.rj->'contents_url')->>'$') ELSE CAST((r.rj->'contents_url') AS VARCHAR) END AS contents_url,
       CASE WHEN json_type((r.rj->'compare_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'compare_url')) = 'VARCHAR' THEN ((r.rj->'compare_url')->>'$') ELSE CAST((r.rj->'compare_url') AS VARCHAR) END AS compare_url,
       CASE WHEN json_type((r.rj->'merges_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'merges_url')) = 'VARCHAR' THEN ((r.rj->'merges_url')->>'$') ELSE CAST((r.rj->'merges_url') AS VARCHAR) END AS merges_url,
       CASE WHEN json_type((r.rj->'archive_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'archive_url')) = 'VARCHAR' THEN ((r.rj->'archive_url')->>'$') ELSE CAST((r.rj->'archive_url') AS VARCHAR) END AS archive_url,
       CASE WHEN json_type((r.rj->'downloads_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'downloads_url')) = 'VARCHAR' THEN ((r.rj->'downloads_url')->>'$') ELSE CAST((r.rj->'downloads_url') AS VARCHAR) END AS downloads_url,
       CASE WHEN json_type((r.rj->'issues_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'issues_url')) = 'VARCHAR' THEN ((r.rj->'issues_url')->>'$') ELSE CAST((r.rj->'issues_url') AS VARCHAR) END AS issues_url,
       CASE WHEN json_type((r.rj->'pulls_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'pulls_url')) = 'VARCHAR' THEN ((r.rj->'pulls_url')->>'$') ELSE CAST((r.rj->'pulls_url') AS VARCHAR) END AS pulls_url,
       CASE WHEN json_type((r.rj->'milestones_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'milestones_url')) = 'VARCHAR' THEN ((r.rj->'milestones_url')->>'$') ELSE CAST((r.rj->'milestones_url') AS VARCHAR) END AS milestones_url,
       CASE WHEN json_type((r.rj->'notifications_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'notifications_url')) = 'VARCHAR' THEN ((r.rj->'notifications_url')->>'$') ELSE CAST((r.rj->'notifications_url') AS VARCHAR) END AS notifications_url,
       CASE WHEN json_type((r.rj->'labels_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'labels_url')) = 'VARCHAR' THEN ((r.rj->'labels_url')->>'$') ELSE CAST((r.rj->'labels_url') AS VARCHAR) END AS labels_url,
       CASE WHEN json_type((r.rj->'releases_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'releases_url')) = 'VARCHAR' THEN ((r.rj->'releases_url')->>'$') ELSE CAST((r.rj->'releases_url') AS VARCHAR) END AS releases_url,
       CASE WHEN json_type((r.rj->'deployments_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'deployments_url')) = 'VARCHAR' THEN ((r.rj->'deployments_url')->>'$') ELSE CAST((r.rj->'deployments_url') AS VARCHAR) END AS deployments_url,
       CASE WHEN json_type((r.rj->'created_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'created_at')) = 'VARCHAR' THEN ((r.rj->'created_at')->>'$') ELSE CAST((r.rj->'created_at') AS VARCHAR) END AS created_at,
       CASE WHEN json_type((r.rj->'updated_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'updated_at')) = 'VARCHAR' THEN ((r.rj->'updated_at')->>'$') ELSE CAST((r.rj->'updated_at') AS VARCHAR) END AS updated_at,
       CASE WHEN json_type((r.rj->'pushed_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'pushed_at')) = 'VARCHAR' THEN ((r.rj->'pushed_at')->>'$') ELSE CAST((r.rj->'pushed_at') AS VARCHAR) END AS pushed_at,
       CASE WHEN json_type((r.rj->'git_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'git_url')) = 'VARCHAR' THEN ((r.rj->'git_url')->>'$') ELSE CAST((r.rj->'git_url') AS VARCHAR) END AS git_url,
       CASE WHEN json_type((r.rj->'ssh_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'ssh_url')) = 'VARCHAR' THEN ((r.rj->'ssh_url')->>'$') ELSE CAST((r.rj->'ssh_url') AS VARCHAR) END AS ssh_url,
       CASE WHEN json_type((r.rj->'clone_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'clone_url')) = 'VARCHAR' THEN ((r.rj->'clone_url')->>'$') ELSE CAST((r.rj->'clone_url') AS VARCHAR) END AS clone_url,
       CASE WHEN json_type((r.rj->'svn_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'svn_url')) = 'VARCHAR' THEN ((r.rj->'svn_url')->>'$') ELSE CAST((r.rj->'svn_url') AS VARCHAR) END AS svn_url,
       CASE WHEN json_type((r.rj->'homepage')) = 'NULL' THEN NULL WHEN json_type((r.rj->'homepage')) = 'VARCHAR' THEN ((r.rj->'homepage')->>'$') ELSE CAST((r.rj->'homepage') AS VARCHAR) END AS homepage,
       TRY_CAST(((r.rj->'size')->>'$') AS INTEGER) AS repo_size,
       TRY_CAST(((r.rj->'stargazers_count')->>'$') AS INTEGER) AS stargazers_count,
       TRY_CAST(((r.rj->'watchers_count')->>'$') AS INTEGER) AS watchers_count,
       CASE WHEN json_type((r.rj->'language')) = 'NULL' THEN NULL WHEN json_type((r.rj->'language')) = 'VARCHAR' THEN ((r.rj->'language')->>'$') ELSE CAST((r.rj->'language') AS VARCHAR) END AS repo_language,
       TRY_CAST(((r.rj->'has_issues')->>'$') AS BOOLEAN) AS has_issues,
       TRY_CAST(((r.rj->'has_projects')->>'$') AS BOOLEAN) AS has_projects,
       TRY_CAST(((r.rj->'has_downloads')->>'$') AS BOOLEAN) AS has_downloads,
       TRY_CAST(((r.rj->'has_wiki')->>'$') AS BOOLEAN) AS has_wiki,
       TRY_CAST(((r.rj->'has_pages')->>'$') AS BOOLEAN) AS has_pages,
       TRY_CAST(((r.rj->'has_discussions')->>'$') AS BOOLEAN) AS has_discussions,
       TRY_CAST(((r.rj->'forks_count')->>'$') AS INTEGER) AS forks_count,
       CASE WHEN json_type((r.rj->'mirror_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'mirror_url')) = 'VARCHAR' THEN ((r.rj->'mirror_url')->>'$') ELSE CAST((r.rj->'mirror_url') AS VARCHAR) END AS mirror_url,
       TRY_CAST(((r.rj->'archived')->>'$') AS BOOLEAN) AS archived,
       TRY_CAST(((r.rj->'disabled')->>'$') AS BOOLEAN) AS disabled,
       TRY_CAST(((r.rj->'open_issues_count')->>'$') AS INTEGER) AS open_issues_count,
       TRY_CAST(((r.rj->'allow_forking')->>'$') AS BOOLEAN) AS allow_forking,
       TRY_CAST(((r.rj->'is_template')->>'$') AS BOOLEAN) AS is_template,
       TRY_CAST(((r.rj->'web_commit_signoff_required')->>'$') AS BOOLEAN) AS web_commit_signoff_required,
       TRY_CAST(((r.rj->'has_pull_requests')->>'$') AS BOOLEAN) AS has_pull_requests,
       CASE WHEN json_type((r.rj->'pull_request_creation_policy')) = 'NULL' THEN NULL WHEN json_type((r.rj->'pull_request_creation_policy')) = 'VARCHAR' THEN ((r.rj->'pull_request_creation_policy')->>'$') ELSE CAST((r.rj->'pull_request_creation_policy') AS VARCHAR) END AS pull_request_creation_policy,
       json_extract_string((r.rj->'topics'), '$[*]') AS topics,
       CASE WHEN json_type((r.rj->'visibility')) = 'NULL' THEN NULL WHEN json_type((r.rj->'visibility')) = 'VARCHAR' THEN ((r.rj->'visibility')->>'$') ELSE CAST((r.rj->'visibility') AS VARCHAR) END AS visibility,
       TRY_CAST(((r.rj->'forks')->>'$') AS INTEGER) AS forks,
       TRY_CAST(((r.rj->'open_issues')->>'$') AS INTEGER) AS open_issues,
       TRY_CAST(((r.rj->'watchers')->>'$') AS INTEGER) AS watchers,
       CASE WHEN json_type((r.rj->'default_branch')) = 'NULL' THEN NULL WHEN json_type((r.rj->'default_branch')) = 'VARCHAR' THEN ((r.rj->'default_branch')->>'$') ELSE CAST((r.rj->'default_branch') AS VARCHAR) END AS default_branch,
       TRY_CAST(((r.rj->'owner'->'id')->>'$') AS BIGINT) AS owner_id,
       TRY_CAST(((r.rj->'permissions'->'admin')->>'$') AS BOOLEAN) AS permissions_admin,
       TRY_CAST(((r.rj->'permissions'->'maintain')->>'$') AS BOOLEAN) AS permissions_maintain,
       TRY_CAST(((r.rj->'permissions'->'push')->>'$') AS BOOLEAN) AS permissions_push,
       TRY_CAST(((r.rj->'permissions'->'triage')->>'$') AS BOOLEAN) AS permissions_triage,
       TRY_CAST(((r.rj->'permissions'->'pull')->>'$') AS BOOLEAN) AS permissions_pull,
       CASE WHEN json_type((r.rj->'license'->'key')) = 'NULL' THEN NULL WHEN json_type((r.rj->'license'->'key')) = 'VARCHAR' THEN ((r.rj->'license'->'key')->>'$') ELSE CAST((r.rj->'license'->'key') AS VARCHAR) END AS license_key,
       CASE WHEN json_type((r.rj->'license'->'name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'license'->'name')) = 'VARCHAR' THEN ((r.rj->'license'->'name')->>'$') ELSE CAST((r.rj->'license'->'name') AS VARCHAR) END AS license_name,
       CASE WHEN json_type((r.rj->'license'->'spdx_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'license'->'spdx_id')) = 'VARCHAR' THEN ((r.rj->'license'->'spdx_id')->>'$') ELSE CAST((r.rj->'license'->'spdx_id') AS VARCHAR) END AS license_spdx_id,
       CASE WHEN json_type((r.rj->'license'->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'license'->'url')) = 'VARCHAR' THEN ((r.rj->'license'->'url')->>'$') ELSE CAST((r.rj->'license'->'url') AS VARCHAR) END AS license_url,
       CASE WHEN json_type((r.rj->'license'->'node_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'license'->'node_id')) = 'VARCHAR' THEN ((r.rj->'license'->'node_id')->>'$') ELSE CAST((r.rj->'license'->'node_id') AS VARCHAR) END AS license_node_id
FROM rec r
WHERE r.resource = 'repos'
