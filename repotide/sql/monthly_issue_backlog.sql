-- Issues opened, closed and still open per repo and UTC month, from each issue's latest rows.
WITH r AS (
  SELECT repo_id, issue_id, CAST(updated_at AS TIMESTAMPTZ) AS u, CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS o,
         CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS c
  FROM raw_issues
),
latest AS (SELECT *, rank() OVER (PARTITION BY repo_id, issue_id ORDER BY u DESC NULLS LAST) AS place FROM r),
issues AS (
  SELECT repo_id, issue_id, min(o) AS o, max(c) AS c FROM latest WHERE place = 1
  GROUP BY repo_id, issue_id HAVING min(o) IS NOT NULL
),
events AS (
  SELECT repo_id, CAST(date_trunc('month', o) AS DATE) AS month, 1 AS opened, 0 AS closed FROM issues
  UNION ALL
  SELECT repo_id, CAST(date_trunc('month', c) AS DATE), 0, 1 FROM issues WHERE c IS NOT NULL
),
months AS (SELECT repo_id, month, sum(opened) AS n_opened, sum(closed) AS n_closed FROM events GROUP BY repo_id, month)
SELECT repo_id, month, CAST(n_opened AS BIGINT) AS n_opened, CAST(n_closed AS BIGINT) AS n_closed,
       CAST(sum(n_opened - n_closed) OVER (PARTITION BY repo_id ORDER BY month) AS BIGINT) AS open_at_end
FROM months
