-- Distinct authors per repo: the linked account, else the lower-cased git e-mail.
SELECT repo_id,
       count(DISTINCT CASE WHEN author_id IS NOT NULL THEN 'id:' || CAST(author_id AS VARCHAR)
                           WHEN git_author_email IS NOT NULL THEN 'email:' || lower(git_author_email) END)
         AS unique_contributors
FROM raw_commits
GROUP BY repo_id
