SELECT
    kind, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS responses, count(*) FILTER (failed) AS failures,
    count(*) FILTER (outcome = 'user_error') AS user_errors,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM {{update_responses}}
GROUP BY ALL
