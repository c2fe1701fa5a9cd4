-- Issue counts by state and comment and reaction totals and means per repo.
SELECT repo_id,
       count(*) AS total_issues,
       count(*) FILTER (WHERE issue_state = 'open') AS open_issues,
       count(*) FILTER (WHERE issue_state = 'closed') AS closed_issues,
       CAST(coalesce(sum(issue_comments), 0) AS BIGINT) AS total_comments,
       avg(issue_comments) AS avg_comments,
       CAST(coalesce(sum(reaction_total_count), 0) AS BIGINT) AS total_reactions,
       avg(reaction_total_count) AS avg_reactions
FROM raw_issues
GROUP BY repo_id
