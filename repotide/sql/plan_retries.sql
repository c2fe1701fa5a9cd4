-- Requests of which every response is an error.
WITH d AS (SELECT DISTINCT * FROM api_responses),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM d),
k AS (
  SELECT *, coalesce(status IN (404, 409, 451)
                     OR (status = 200 AND json_type(js) = 'ARRAY' AND (resource <> 'user' OR json_array_length(js) = 0))
                     OR (status = 200 AND json_type(js) = 'OBJECT' AND resource = 'user'), false) AS settled
  FROM j
)
SELECT run_id, stage, resource, login, repo_name, page, per_page, count(*) AS n_attempts, max(fetched_at) AS last_fetched_at
FROM k
GROUP BY run_id, stage, resource, login, repo_name, page, per_page
HAVING NOT bool_or(settled)
