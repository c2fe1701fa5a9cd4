-- Kaplan-Meier estimate of how long issues stay open, per repo.
WITH rows AS (
  SELECT repo_id, issue_id, CAST(updated_at AS TIMESTAMPTZ) AS updated, epoch_us(CAST(created_at AS TIMESTAMPTZ)) AS opened,
         epoch_us(CAST(closed_at AS TIMESTAMPTZ)) AS closed
  FROM raw_issues
),
latest AS (SELECT * FROM rows QUALIFY rank() OVER (PARTITION BY repo_id, issue_id ORDER BY updated DESC NULLS LAST) = 1),
issues AS (SELECT repo_id, min(opened) AS opened, max(closed) AS closed FROM latest GROUP BY repo_id, issue_id),
ages AS (
  SELECT repo_id, coalesce(closed, (SELECT epoch_us(max(updated)) FROM rows)) - opened AS age, count(*) AS n, count(closed) AS c
  FROM issues GROUP BY ALL HAVING age >= 0
),
watched AS (SELECT *, sum(n) OVER (PARTITION BY repo_id ORDER BY age DESC) AS w FROM ages),
shares AS (SELECT *, product(1 - c / w) OVER (PARTITION BY repo_id ORDER BY age) AS share FROM watched)
SELECT repo_id, CAST(sum(n) AS BIGINT) AS n_issues, CAST(sum(c) AS BIGINT) AS n_closed,
       min(CASE WHEN share <= 0.5 + 1e-9 THEN age END) / 86400000000 AS median_days
FROM shares GROUP BY repo_id
