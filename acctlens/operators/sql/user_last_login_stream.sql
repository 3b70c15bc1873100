-- Latest success and failure per account with log rows.
SELECT user_id,
       max(attempted_at) FILTER (WHERE is_authenticated) AS last_success_at,
       max(attempted_at) FILTER (WHERE NOT is_authenticated) AS last_failure_at
FROM sys_log WHERE user_id IS NOT NULL GROUP BY user_id
