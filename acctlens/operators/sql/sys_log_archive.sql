-- What the log held before September 2024, per account and address.
SELECT user_id, ip_address,
       count(*) FILTER (is_authenticated) AS successes,
       count(*) FILTER (NOT is_authenticated) AS failures,
       max(attempted_at) FILTER (is_authenticated) AS last_success_at,
       max(attempted_at) FILTER (NOT is_authenticated) AS last_failure_at
FROM (SELECT DISTINCT * FROM sys_log)
WHERE attempted_at < TIMESTAMP '2024-09-01'
GROUP BY user_id, ip_address
