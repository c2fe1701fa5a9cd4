-- Staging view of commits: raw columns in order, timestamps cast to instants.
SELECT sha,
       node_id,
       url,
       html_url,
       comments_url,
       repo_id,
       repo_message,
       comment_count,
       git_author_name,
       git_author_email,
       CAST(git_author_date AS TIMESTAMPTZ) AS git_author_date,
       git_committer_name,
       git_committer_email,
       git_committer_date,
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
       tree_url,
       verified,
       verification_reason,
       verification_signature,
       verification_payload,
       CAST(verified_at AS TIMESTAMPTZ) AS verified_at,
       parent_shas
FROM raw_commits
