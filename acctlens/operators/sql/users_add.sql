-- Outcome of each sign-up call.
WITH c AS (
  SELECT *, CASE WHEN trim(user_type) IS NULL OR trim(user_type) = '' THEN 'C'
                 ELSE upper(trim(user_type)) END AS ut,
         lower(regexp_replace(email, '\s+$', '')) AS k
  FROM account_calls WHERE proc = 'add_user'),
v AS (
  SELECT *, (email IS NULL OR password IS NULL OR first_name IS NULL OR last_name IS NULL
             OR street_name IS NULL OR street_number IS NULL OR postal_code IS NULL OR city IS NULL
             OR country IS NULL OR length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255 OR length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
             OR length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255 OR length(street_name) + length(regexp_replace(street_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255 OR length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
             OR length(postal_code) + length(regexp_replace(postal_code, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 30 OR length(country) + length(regexp_replace(country, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 60
             OR street_number NOT BETWEEN -32768 AND 32767 OR ut NOT IN ('A', 'C')) AS bad,
         k IN (SELECT lower(regexp_replace(email, '\s+$', '')) FROM users) AS taken
  FROM c),
f AS (
  SELECT *, CASE WHEN NOT bad AND NOT taken
                 THEN row_number() OVER (PARTITION BY k, NOT bad AND NOT taken ORDER BY call_id) END AS r
  FROM v),
o AS (
  SELECT call_id, CASE WHEN bad THEN 'INVALID' WHEN taken THEN 'EMAIL_TAKEN'
                       WHEN r = 1 THEN 'ADDED' ELSE 'DUPLICATE' END AS outcome
  FROM f)
SELECT call_id, outcome,
       CASE WHEN outcome = 'ADDED' THEN CAST(coalesce((SELECT max(user_id) FROM users), 0)
            + row_number() OVER (PARTITION BY outcome = 'ADDED' ORDER BY call_id) AS BIGINT) END AS user_id
FROM o
