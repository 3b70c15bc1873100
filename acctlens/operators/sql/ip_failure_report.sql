-- Profile of every source address.
WITH log AS (SELECT DISTINCT * FROM sys_log WHERE ip_address IS NOT NULL)
SELECT ip_address, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT is_authenticated) AS BIGINT) AS failures,
       CAST(count(DISTINCT lower(regexp_replace(email, '\s+$', ''))) AS BIGINT) AS distinct_emails,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       min(attempted_at) AS first_seen, max(attempted_at) AS last_seen
FROM log GROUP BY ip_address
