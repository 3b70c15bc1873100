-- Hourly counts of log rows that are not more than a day behind earlier ids.
WITH r AS (SELECT DISTINCT * FROM sys_log),
m AS (
  SELECT *, max(attempted_at) OVER (ORDER BY sys_log_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r)
SELECT date_trunc('hour', attempted_at) AS window_start, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE is_authenticated) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE NOT is_authenticated) AS BIGINT) AS failures
FROM m WHERE prev_max IS NULL OR attempted_at >= prev_max - INTERVAL 1 DAY
GROUP BY 1
