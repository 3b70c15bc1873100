-- Users whose street name equals 'harbour lane' ignoring case and trailing spaces.
SELECT DISTINCT user_id, email, first_name, last_name, street_name, postal_code, city
FROM users
WHERE lower(regexp_replace(street_name, '\s+$', '')) = 'harbour lane'
