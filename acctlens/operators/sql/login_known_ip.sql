-- Whether each attempt's address is one its account logged in from.
WITH acc AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS user_id FROM users GROUP BY 1),
known AS (
  SELECT DISTINCT user_id, ip_address FROM sys_log
  WHERE is_authenticated AND user_id IS NOT NULL AND ip_address IS NOT NULL),
a AS (SELECT DISTINCT attempt_id, email, ip_address FROM login_attempts)
SELECT a.attempt_id, acc.user_id,
       coalesce(k.user_id IS NOT NULL, false) AS ip_ok
FROM a LEFT JOIN acc ON acc.k = lower(regexp_replace(a.email, '\s+$', ''))
LEFT JOIN known k ON k.user_id = acc.user_id AND k.ip_address = a.ip_address
