-- Users whose trimmed postal code lies in ['40', '45').
SELECT DISTINCT user_id, email, first_name, last_name, street_name, postal_code, city
FROM users
WHERE regexp_replace(regexp_replace(postal_code, '^\s+', ''), '\s+$', '') >= '40'
  AND regexp_replace(regexp_replace(postal_code, '^\s+', ''), '\s+$', '') < '45'
