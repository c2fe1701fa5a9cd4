-- Mart fact_commits: projection of the staged commits, one row per raw row.
SELECT sha,
       repo_id,
       repo_message,
       comment_count,
       git_author_name,
       git_author_email,
       CAST(git_author_date AS TIMESTAMPTZ) AS git_author_date,
       git_committer_name,
       git_committer_email,
       CAST(git_committer_date AS TIMESTAMPTZ) AS git_committer_date,
       author_login,
       author_id,
       author_type,
       author_site_admin,
       author_user_view_type,
       committer_login,
       committer_id,
       committer_type,
       committer_site_admin,
       committer_user_view_type,
       tree_sha,
       verified,
       verification_reason,
       CAST(verified_at AS TIMESTAMPTZ) AS verified_at,
       parent_shas,
       html_url
FROM raw_commits
