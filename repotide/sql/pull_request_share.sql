-- Per repo: issue rows split into pull requests (web URL with /pull/) and plain issues.
SELECT repo_id,
       count(*) AS total_items,
       count(*) FILTER (WHERE coalesce(contains(html_url, '/pull/'), false)) AS pull_requests,
       count(*) - count(*) FILTER (WHERE coalesce(contains(html_url, '/pull/'), false)) AS plain_issues,
       (count(*) FILTER (WHERE coalesce(contains(html_url, '/pull/'), false)))::DOUBLE / count(*) AS pull_request_share
FROM raw_issues
GROUP BY repo_id
