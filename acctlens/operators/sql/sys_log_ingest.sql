-- The clean login log: valid distinct rows with the email key and date.
SELECT DISTINCT sys_log_id, user_id, ip_address, email, lower(regexp_replace(email, '\s+$', '')) AS email_key,
       attempted_at, is_authenticated, CAST(attempted_at AS DATE) AS attempt_date
FROM sys_log
WHERE email IS NOT NULL AND attempted_at IS NOT NULL AND is_authenticated IS NOT NULL
  AND length(email) <= 255 AND (ip_address IS NULL OR length(ip_address) <= 128)
