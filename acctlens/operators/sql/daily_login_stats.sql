-- Login activity per calendar day.
WITH log AS (SELECT DISTINCT * FROM sys_log)
SELECT CAST(attempted_at AS DATE) AS attempt_date,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE is_authenticated) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE NOT is_authenticated) AS BIGINT) AS failures,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(count(DISTINCT ip_address) AS BIGINT) AS distinct_ips,
       CAST(count(DISTINCT lower(regexp_replace(email, '\s+$', ''))) AS BIGINT) AS distinct_emails
FROM log GROUP BY 1
