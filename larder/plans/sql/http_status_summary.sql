-- uses: attempts
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
       CASE WHEN timed_out THEN 'timeout' ELSE CAST(status_code AS VARCHAR) END AS outcome,
       count(*) AS attempts, CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms
FROM attempts GROUP BY ALL
