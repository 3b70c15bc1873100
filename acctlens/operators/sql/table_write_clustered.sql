-- The log with its email key, one row per id.
SELECT DISTINCT sys_log_id, user_id, ip_address, email, lower(regexp_replace(email, '\s+$', '')) AS email_key,
       attempted_at, is_authenticated
FROM sys_log
