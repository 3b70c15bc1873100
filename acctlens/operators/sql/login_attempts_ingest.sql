-- The clean attempts table: valid distinct rows with the email key and date.
SELECT DISTINCT attempt_id, email, lower(regexp_replace(email, '\s+$', '')) AS email_key, password,
       ip_address, attempted_at, CAST(attempted_at AS DATE) AS attempt_date
FROM login_attempts
WHERE email IS NOT NULL AND attempted_at IS NOT NULL AND length(email) <= 255
