-- Addresses behind at least one percent of all failed logins.
WITH fails AS (SELECT DISTINCT sys_log_id, ip_address FROM sys_log WHERE NOT is_authenticated)
SELECT ip_address, CAST(count(*) AS BIGINT) AS est_failures
FROM fails WHERE ip_address IS NOT NULL
GROUP BY ip_address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fails)
