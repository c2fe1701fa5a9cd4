-- Mart dim_users: projection of the staged users, one row per raw row.
SELECT user_id,
       login,
       html_url,
       user_type,
       user_view_type,
       site_admin,
       user_name,
       company,
       blog,
       user_location,
       email,
       hireable,
       bio,
       twitter_username,
       public_repos,
       public_gists,
       followers,
       user_following,
       CAST(created_at AS TIMESTAMPTZ) AS created_at,
       CAST(updated_at AS TIMESTAMPTZ) AS updated_at
FROM raw_users
