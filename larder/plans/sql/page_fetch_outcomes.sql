-- uses: attempts
SELECT run_id, page, count(*) AS attempts,
       count(*) FILTER (WHERE status_code = 503) AS n_503,
       count(*) FILTER (WHERE timed_out) AS n_timeouts,
       bool_or(coalesce(status_code = 200, false)) AS succeeded,
       arg_max(status_code, attempt) AS final_status,
       CAST(coalesce(sum(CASE WHEN status_code = 503 OR timed_out THEN CAST(pow(2, attempt - 1) AS BIGINT) END), 0) AS BIGINT) AS wait_s,
       timezone('UTC', min(requested_at)) AS first_requested_at,
       timezone('UTC', max(requested_at)) AS last_requested_at
FROM attempts GROUP BY run_id, page
