-- Largest number of stored issue rows of one repo; NULL on an empty table.
SELECT max(n) AS max_issues FROM (SELECT repo_id, count(*) AS n FROM raw_issues GROUP BY repo_id)
