-- Users whose last name equals 'KVARNSTRÖM ' ignoring case and trailing spaces.
SELECT DISTINCT user_id, email, first_name, last_name, street_name, postal_code, city
FROM users
WHERE lower(regexp_replace(last_name, '\s+$', '')) = lower(regexp_replace('KVARNSTRÖM ', '\s+$', ''))
