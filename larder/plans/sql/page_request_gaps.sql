-- uses: attempts
WITH pp AS (
  SELECT run_id, page, min(requested_at) AS next_at,
         arg_min(epoch_us(requested_at) + CAST(elapsed_ms AS BIGINT) * 1000, attempt) FILTER (WHERE status_code = 200) AS done_us
  FROM attempts GROUP BY run_id, page
)
SELECT cur.run_id, cur.page,
       CAST(floor((epoch_us(cur.next_at) - prev.done_us) / 1000.0) AS BIGINT) AS gap_ms,
       floor((epoch_us(cur.next_at) - prev.done_us) / 1000.0) < 2000 AS below_pause
FROM pp cur JOIN pp prev ON prev.run_id = cur.run_id AND prev.page = cur.page - 1
WHERE cur.page > 1 AND prev.done_us IS NOT NULL
