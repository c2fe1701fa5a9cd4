-- Every ok user detail flattened to the raw user columns, with its request context.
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
       CASE WHEN json_type((r.rj->'login')) = 'NULL' THEN NULL WHEN json_type((r.rj->'login')) = 'VARCHAR' THEN ((r.rj->'login')->>'$') ELSE CAST((r.rj->'login') AS VARCHAR) END AS login,
       TRY_CAST(((r.rj->'id')->>'$') AS BIGINT) AS user_id,
       CASE WHEN json_type((r.rj->'node_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'node_id')) = 'VARCHAR' THEN ((r.rj->'node_id')->>'$') ELSE CAST((r.rj->'node_id') AS VARCHAR) END AS node_id,
       CASE WHEN json_type((r.rj->'avatar_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'avatar_url')) = 'VARCHAR' THEN ((r.rj->'avatar_url')->>'$') ELSE CAST((r.rj->'avatar_url') AS VARCHAR) END AS avatar_url,
       CASE WHEN json_type((r.rj->'gravatar_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'gravatar_id')) = 'VARCHAR' THEN ((r.rj->'gravatar_id')->>'$') ELSE CAST((r.rj->'gravatar_id') AS VARCHAR) END AS gravatar_id,
       CASE WHEN json_type((r.rj->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'url')) = 'VARCHAR' THEN ((r.rj->'url')->>'$') ELSE CAST((r.rj->'url') AS VARCHAR) END AS url,
       CASE WHEN json_type((r.rj->'html_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'html_url')) = 'VARCHAR' THEN ((r.rj->'html_url')->>'$') ELSE CAST((r.rj->'html_url') AS VARCHAR) END AS html_url,
       CASE WHEN json_type((r.rj->'followers_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'followers_url')) = 'VARCHAR' THEN ((r.rj->'followers_url')->>'$') ELSE CAST((r.rj->'followers_url') AS VARCHAR) END AS followers_url,
       CASE WHEN json_type((r.rj->'following_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'following_url')) = 'VARCHAR' THEN ((r.rj->'following_url')->>'$') ELSE CAST((r.rj->'following_url') AS VARCHAR) END AS following_url,
       CASE WHEN json_type((r.rj->'gists_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'gists_url')) = 'VARCHAR' THEN ((r.rj->'gists_url')->>'$') ELSE CAST((r.rj->'gists_url') AS VARCHAR) END AS gists_url,
       CASE WHEN json_type((r.rj->'starred_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'starred_url')) = 'VARCHAR' THEN ((r.rj->'starred_url')->>'$') ELSE CAST((r.rj->'starred_url') AS VARCHAR) END AS starred_url,
       CASE WHEN json_type((r.rj->'subscriptions_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'subscriptions_url')) = 'VARCHAR' THEN ((r.rj->'subscriptions_url')->>'$') ELSE CAST((r.rj->'subscriptions_url') AS VARCHAR) END AS subscriptions_url,
       CASE WHEN json_type((r.rj->'organizations_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'organizations_url')) = 'VARCHAR' THEN ((r.rj->'organizations_url')->>'$') ELSE CAST((r.rj->'organizations_url') AS VARCHAR) END AS organizations_url,
       CASE WHEN json_type((r.rj->'repos_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'repos_url')) = 'VARCHAR' THEN ((r.rj->'repos_url')->>'$') ELSE CAST((r.rj->'repos_url') AS VARCHAR) END AS repos_url,
       CASE WHEN json_type((r.rj->'events_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'events_url')) = 'VARCHAR' THEN ((r.rj->'events_url')->>'$') ELSE CAST((r.rj->'events_url') AS VARCHAR) END AS events_url,
       CASE WHEN json_type((r.rj->'received_events_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'received_events_url')) = 'VARCHAR' THEN ((r.rj->'received_events_url')->>'$') ELSE CAST((r.rj->'received_events_url') AS VARCHAR) END AS received_events_url,
       CASE WHEN json_type((r.rj->'type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'type')) = 'VARCHAR' THEN ((r.rj->'type')->>'$') ELSE CAST((r.rj->'type') AS VARCHAR) END AS user_type,
       CASE WHEN json_type((r.rj->'user_view_type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'user_view_type')) = 'VARCHAR' THEN ((r.rj->'user_view_type')->>'$') ELSE CAST((r.rj->'user_view_type') AS VARCHAR) END AS user_view_type,
       TRY_CAST(((r.rj->'site_admin')->>'$') AS BOOLEAN) AS site_admin,
       CASE WHEN json_type((r.rj->'name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'name')) = 'VARCHAR' THEN ((r.rj->'name')->>'$') ELSE CAST((r.rj->'name') AS VARCHAR) END AS user_name,
       CASE WHEN json_type((r.rj->'company')) = 'NULL' THEN NULL WHEN json_type((r.rj->'company')) = 'VARCHAR' THEN ((r.rj->'company')->>'$') ELSE CAST((r.rj->'company') AS VARCHAR) END AS company,
       CASE WHEN json_type((r.rj->'blog')) = 'NULL' THEN NULL WHEN json_type((r.rj->'blog')) = 'VARCHAR' THEN ((r.rj->'blog')->>'$') ELSE CAST((r.rj->'blog') AS VARCHAR) END AS blog,
       CASE WHEN json_type((r.rj->'location')) = 'NULL' THEN NULL WHEN json_type((r.rj->'location')) = 'VARCHAR' THEN ((r.rj->'location')->>'$') ELSE CAST((r.rj->'location') AS VARCHAR) END AS user_location,
       CASE WHEN json_type((r.rj->'email')) = 'NULL' THEN NULL WHEN json_type((r.rj->'email')) = 'VARCHAR' THEN ((r.rj->'email')->>'$') ELSE CAST((r.rj->'email') AS VARCHAR) END AS email,
       TRY_CAST(((r.rj->'hireable')->>'$') AS BOOLEAN) AS hireable,
       CASE WHEN json_type((r.rj->'bio')) = 'NULL' THEN NULL WHEN json_type((r.rj->'bio')) = 'VARCHAR' THEN ((r.rj->'bio')->>'$') ELSE CAST((r.rj->'bio') AS VARCHAR) END AS bio,
       CASE WHEN json_type((r.rj->'twitter_username')) = 'NULL' THEN NULL WHEN json_type((r.rj->'twitter_username')) = 'VARCHAR' THEN ((r.rj->'twitter_username')->>'$') ELSE CAST((r.rj->'twitter_username') AS VARCHAR) END AS twitter_username,
       TRY_CAST(((r.rj->'public_repos')->>'$') AS INTEGER) AS public_repos,
       TRY_CAST(((r.rj->'public_gists')->>'$') AS INTEGER) AS public_gists,
       TRY_CAST(((r.rj->'followers')->>'$') AS INTEGER) AS followers,
       TRY_CAST(((r.rj->'following')->>'$') AS INTEGER) AS user_following,
       CASE WHEN json_type((r.rj->'created_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'created_at')) = 'VARCHAR' THEN ((r.rj->'created_at')->>'$') ELSE CAST((r.rj->'created_at') AS VARCHAR) END AS created_at,
       CASE WHEN json_type((r.rj->'updated_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'updated_at')) = 'VARCHAR' THEN ((r.rj->'updated_at')->>'$') ELSE CAST((r.rj->'updated_at') AS VARCHAR) END AS updated_at
FROM rec r
WHERE r.resource = 'user'
