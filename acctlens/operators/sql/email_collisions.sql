-- Accounts whose emails are equal except for case or trailing spaces.
WITH u AS (
  SELECT DISTINCT user_id, email, lower(regexp_replace(email, '\s+$', '')) AS email_key FROM users),
k AS (SELECT email_key, count(*) AS accounts FROM u GROUP BY email_key HAVING count(*) > 1)
SELECT u.user_id, u.email, u.email_key, CAST(k.accounts AS BIGINT) AS accounts
FROM u JOIN k USING (email_key)
