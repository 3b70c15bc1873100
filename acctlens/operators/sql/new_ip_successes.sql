-- First successful login of each account from each address.
WITH ok AS (
  SELECT DISTINCT sys_log_id, user_id, ip_address, attempted_at FROM sys_log
  WHERE is_authenticated AND user_id IS NOT NULL AND ip_address IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ip_address ORDER BY attempted_at, sys_log_id) AS rp,
         row_number() OVER (PARTITION BY user_id ORDER BY attempted_at, sys_log_id) AS ru
  FROM ok)
SELECT user_id, ip_address, sys_log_id, attempted_at AS first_success_at, ru = 1 AS is_first_address
FROM r WHERE rp = 1
