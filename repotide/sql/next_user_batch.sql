-- Per run, the 60 smallest listed user ids above the cursor, ranked.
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
)
SELECT run_id, user_id, login, rank FROM (
  SELECT run_id, user_id, login, CAST(row_number() OVER (PARTITION BY run_id ORDER BY user_id) AS INTEGER) AS rank
  FROM since
) WHERE rank <= 60
