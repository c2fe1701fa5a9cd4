-- Distinct requests per run and stage, failed ones included, plus a per-run total with stage NULL.
WITH req AS (
  SELECT DISTINCT run_id, stage, resource, login, repo_name, page, per_page FROM api_responses
), per_stage AS (
  SELECT run_id, stage, count(*) AS n_requests FROM req GROUP BY run_id, stage
)
SELECT run_id, stage, n_requests FROM per_stage
UNION ALL
SELECT run_id, NULL, CAST(sum(n_requests) AS BIGINT) FROM per_stage GROUP BY run_id
