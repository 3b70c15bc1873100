-- Log rows whose account id does not belong to the typed email.
SELECT l.sys_log_id, l.user_id, l.email AS log_email, u.email AS account_email
FROM (SELECT DISTINCT sys_log_id, user_id, email FROM sys_log WHERE user_id IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT user_id, email FROM users) u USING (user_id)
WHERE u.email IS NULL
   OR lower(regexp_replace(u.email, '\s+$', '')) <> lower(regexp_replace(l.email, '\s+$', ''))
