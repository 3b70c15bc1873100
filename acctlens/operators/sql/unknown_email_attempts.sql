-- Login attempts on emails that belong to no account.
WITH a AS (
  SELECT DISTINCT attempt_id, ip_address, attempted_at,
         lower(regexp_replace(email, '\s+$', '')) AS email_key
  FROM login_attempts)
SELECT email_key, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT ip_address) AS BIGINT) AS distinct_ips,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM a
WHERE email_key NOT IN (SELECT lower(regexp_replace(email, '\s+$', '')) FROM users)
GROUP BY email_key
