-- The next batch's users replaced by their ok detail record, with the raw user columns.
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
cursor AS (SELECT coalesce(max(user_id), 0) AS last_user_id FROM raw_users),
listed AS (
  SELECT run_id, TRY_CAST(rj->>'id' AS BIGINT) AS user_id, rj->>'login' AS login, ordinal
  FROM rec WHERE resource = 'user_list'
),
since AS (
  SELECT run_id, user_id, arg_min(login, ordinal) AS login, min(ordinal) AS ordinal
  FROM listed, cursor WHERE user_id > last_user_id GROUP BY run_id, user_id
),
batch AS (
  SELECT run_id, user_id, login FROM (
    SELECT run_id, user_id, login, row_number() OVER (PARTITION BY run_id ORDER BY user_id) AS rank FROM since
  ) WHERE rank <= 60
),
details AS (
  SELECT run_id, login, arg_min(rj, fetched_at) AS rj FROM rec
  WHERE resource = 'user' AND login IS NOT NULL GROUP BY run_id, login
)
SELECT b.run_id,
       CASE WHEN json_type((d.rj->'login')) = 'NULL' THEN NULL WHEN json_type((d.rj->'login')) = 'VARCHAR' THEN ((d.rj->'login')->>'$') ELSE CAST((d.rj->'login') AS VARCHAR) END AS login,
       TRY_CAST(((d.rj->'id')->>'$') AS BIGINT) AS user_id,
       CASE WHEN json_type((d.rj->'node_id')) = 'NULL' THEN NULL WHEN json_type((d.rj->'node_id')) = 'VARCHAR' THEN ((d.rj->'node_id')->>'$') ELSE CAST((d.rj->'node_id') AS VARCHAR) END AS node_id,
       CASE WHEN json_type((d.rj->'avatar_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'avatar_url')) = 'VARCHAR' THEN ((d.rj->'avatar_url')->>'$') ELSE CAST((d.rj->'avatar_url') AS VARCHAR) END AS avatar_url,
       CASE WHEN json_type((d.rj->'gravatar_id')) = 'NULL' THEN NULL WHEN json_type((d.rj->'gravatar_id')) = 'VARCHAR' THEN ((d.rj->'gravatar_id')->>'$') ELSE CAST((d.rj->'gravatar_id') AS VARCHAR) END AS gravatar_id,
       CASE WHEN json_type((d.rj->'url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'url')) = 'VARCHAR' THEN ((d.rj->'url')->>'$') ELSE CAST((d.rj->'url') AS VARCHAR) END AS url,
       CASE WHEN json_type((d.rj->'html_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'html_url')) = 'VARCHAR' THEN ((d.rj->'html_url')->>'$') ELSE CAST((d.rj->'html_url') AS VARCHAR) END AS html_url,
       CASE WHEN json_type((d.rj->'followers_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'followers_url')) = 'VARCHAR' THEN ((d.rj->'followers_url')->>'$') ELSE CAST((d.rj->'followers_url') AS VARCHAR) END AS followers_url,
       CASE WHEN json_type((d.rj->'following_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'following_url')) = 'VARCHAR' THEN ((d.rj->'following_url')->>'$') ELSE CAST((d.rj->'following_url') AS VARCHAR) END AS following_url,
       CASE WHEN json_type((d.rj->'gists_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'gists_url')) = 'VARCHAR' THEN ((d.rj->'gists_url')->>'$') ELSE CAST((d.rj->'gists_url') AS VARCHAR) END AS gists_url,
       CASE WHEN json_type((d.rj->'starred_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'starred_url')) = 'VARCHAR' THEN ((d.rj->'starred_url')->>'$') ELSE CAST((d.rj->'starred_url') AS VARCHAR) END AS starred_url,
       CASE WHEN json_type((d.rj->'subscriptions_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'subscriptions_url')) = 'VARCHAR' THEN ((d.rj->'subscriptions_url')->>'$') ELSE CAST((d.rj->'subscriptions_url') AS VARCHAR) END AS subscriptions_url,
       CASE WHEN json_type((d.rj->'organizations_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'organizations_url')) = 'VARCHAR' THEN ((d.rj->'organizations_url')->>'$') ELSE CAST((d.rj->'organizations_url') AS VARCHAR) END AS organizations_url,
       CASE WHEN json_type((d.rj->'repos_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'repos_url')) = 'VARCHAR' THEN ((d.rj->'repos_url')->>'$') ELSE CAST((d.rj->'repos_url') AS VARCHAR) END AS repos_url,
       CASE WHEN json_type((d.rj->'events_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'events_url')) = 'VARCHAR' THEN ((d.rj->'events_url')->>'$') ELSE CAST((d.rj->'events_url') AS VARCHAR) END AS events_url,
       CASE WHEN json_type((d.rj->'received_events_url')) = 'NULL' THEN NULL WHEN json_type((d.rj->'received_events_url')) = 'VARCHAR' THEN ((d.rj->'received_events_url')->>'$') ELSE CAST((d.rj->'received_events_url') AS VARCHAR) END AS received_events_url,
       CASE WHEN json_type((d.rj->'type')) = 'NULL' THEN NULL WHEN json_type((d.rj->'type')) = 'VARCHAR' THEN ((d.rj->'type')->>'$') ELSE CAST((d.rj->'type') AS VARCHAR) END AS user_type,
       CASE WHEN json_type((d.rj->'user_view_type')) = 'NULL' THEN NULL WHEN json_type((d.rj->'user_view_type')) = 'VARCHAR' THEN ((d.rj->'user_view_type')->>'$') ELSE CAST((d.rj->'user_view_type') AS VARCHAR) END AS user_view_type,
       TRY_CAST(((d.rj->'site_admin')->>'$') AS BOOLEAN) AS site_admin,
       CASE WHEN json_type((d.rj->'name')) = 'NULL' THEN NULL WHEN json_type((d.rj->'name')) = 'VARCHAR' THEN ((d.rj->'name')->>'$') ELSE CAST((d.rj->'name') AS VARCHAR) END AS user_name,
       CASE WHEN json_type((d.rj->'company')) = 'NULL' THEN NULL WHEN json_type((d.rj->'company')) = 'VARCHAR' THEN ((d.rj->'company')->>'$') ELSE CAST((d.rj->'company') AS VARCHAR) END AS company,
       CASE WHEN json_type((d.rj->'blog')) = 'NULL' THEN NULL WHEN json_type((d.rj->'blog')) = 'VARCHAR' THEN ((d.rj->'blog')->>'$') ELSE CAST((d.rj->'blog') AS VARCHAR) END AS blog,
       CASE WHEN json_type((d.rj->'location')) = 'NULL' THEN NULL WHEN json_type((d.rj->'location')) = 'VARCHAR' THEN ((d.rj->'location')->>'$') ELSE CAST((d.rj->'location') AS VARCHAR) END AS user_location,
       CASE WHEN json_type((d.rj->'email')) = 'NULL' THEN NULL WHEN json_type((d.rj->'email')) = 'VARCHAR' THEN ((d.rj->'email')->>'$') ELSE CAST((d.rj->'email') AS VARCHAR) END AS email,
       TRY_CAST(((d.rj->'hireable')->>'$') AS BOOLEAN) AS hireable,
       CASE WHEN json_type((d.rj->'bio')) = 'NULL' THEN NULL WHEN json_type((d.rj->'bio')) = 'VARCHAR' THEN ((d.rj->'bio')->>'$') ELSE CAST((d.rj->'bio') AS VARCHAR) END AS bio,
       CASE WHEN json_type((d.rj->'twitter_username')) = 'NULL' THEN NULL WHEN json_type((d.rj->'twitter_username')) = 'VARCHAR' THEN ((d.rj->'twitter_username')->>'$') ELSE CAST((d.rj->'twitter_username') AS VARCHAR) END AS twitter_username,
       TRY_CAST(((d.rj->'public_repos')->>'$') AS INTEGER) AS public_repos,
       TRY_CAST(((d.rj->'public_gists')->>'$') AS INTEGER) AS public_gists,
       TRY_CAST(((d.rj->'followers')->>'$') AS INTEGER) AS followers,
       TRY_CAST(((d.rj->'following')->>'$') AS INTEGER) AS user_following,
       CASE WHEN json_type((d.rj->'created_at')) = 'NULL' THEN NULL WHEN json_type((d.rj->'created_at')) = 'VARCHAR' THEN ((d.rj->'created_at')->>'$') ELSE CAST((d.rj->'created_at') AS VARCHAR) END AS created_at,
       CASE WHEN json_type((d.rj->'updated_at')) = 'NULL' THEN NULL WHEN json_type((d.rj->'updated_at')) = 'VARCHAR' THEN ((d.rj->'updated_at')->>'$') ELSE CAST((d.rj->'updated_at') AS VARCHAR) END AS updated_at
FROM batch b JOIN details d ON d.run_id = b.run_id AND d.login = b.login
