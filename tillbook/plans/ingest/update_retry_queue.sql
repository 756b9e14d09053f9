SELECT
    kind, subject_id, arg_min(outcome, age) AS outcome, max(landed_at) AS last_attempt_at,
    coalesce(min(age) FILTER (NOT failed), count(*)) AS failures
FROM (SELECT *, row_number() OVER (
          PARTITION BY kind, subject_id ORDER BY landed_at DESC, file_id DESC) - 1 AS age
      FROM {{update_responses}} WHERE subject_id IS NOT NULL)
GROUP BY kind, subject_id
HAVING failures > 0
