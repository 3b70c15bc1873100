-- The latest failed log row; the higher id wins a tie.
SELECT DISTINCT sys_log_id, user_id, ip_address, email, attempted_at, is_authenticated
FROM sys_log WHERE NOT is_authenticated
ORDER BY attempted_at DESC, sys_log_id DESC LIMIT 1
