-- Per user listing of the repo top-up, the first 5 repos not stored yet by listing position.
WITH d AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM d),
cl AS (
  SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN json_array_length(js) END AS len,
         CASE WHEN status IN (404, 409, 451) THEN 'empty'
              WHEN status = 200 AND json_type(js) = 'ARRAY' AND json_array_length(js) = 0 THEN 'empty'
              WHEN status = 200 AND resource = 'user' AND json_type(js) = 'OBJECT' THEN 'ok'
              WHEN status = 200 AND resource <> 'user' AND json_type(js) = 'ARRAY' AND json_array_length(js) > 0 THEN 'ok'
              ELSE 'error' END AS outcome
  FROM c
),
bp AS (
  SELECT *, min(CASE WHEN outcome <> 'ok' THEN page END) OVER w AS stop FROM cl
  WHERE resource = 'repos' AND stage = 'repos' AND page <= CASE resource WHEN 'repos' THEN 5 WHEN 'commits' THEN 5 WHEN 'issues' THEN 3 END
  WINDOW w AS (PARTITION BY run_id, stage, resource, login, repo_name)
),
rd AS (
  SELECT *, dense_rank() OVER (PARTITION BY run_id, stage, resource, login, repo_name ORDER BY page) AS okrank
  FROM bp WHERE outcome = 'ok'
),
read_pages AS (SELECT * FROM rd WHERE okrank = page AND (stop IS NULL OR page < stop)),
recs AS (
  SELECT run_id, login, CAST((page - 1) * per_page + i + 1 AS INTEGER) AS ordinal,
         TRY_CAST(json_extract(js, '$[' || i || ']')->>'id' AS BIGINT) AS repo_id
  FROM (SELECT *, unnest(range(CAST(json_array_length(js) AS BIGINT))) AS i FROM read_pages)
),
new AS (
  SELECT run_id, login, repo_id, min(ordinal) AS ordinal FROM recs c
  WHERE NOT EXISTS (SELECT 1 FROM raw_repos t WHERE t.repo_id IS NOT DISTINCT FROM c.repo_id)
  GROUP BY run_id, login, repo_id
)
SELECT run_id, login, repo_id, ordinal, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, login ORDER BY ordinal) AS INTEGER) AS rank FROM new
) WHERE rank <= 5
