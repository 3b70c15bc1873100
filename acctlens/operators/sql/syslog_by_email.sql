-- Every log row of the email of account 1.
SELECT DISTINCT l.sys_log_id, l.user_id, l.ip_address, l.email, l.attempted_at, l.is_authenticated
FROM sys_log l
WHERE lower(regexp_replace(l.email, '\s+$', '')) =
      (SELECT lower(regexp_replace(min(email), '\s+$', '')) FROM users WHERE user_id = 1)
