-- Broken rules of account rows (lengths in UTF-16 code units).
WITH u AS (SELECT DISTINCT * FROM users),
r AS (
  SELECT user_id, 'email' AS column_name, 'NULL' AS rule FROM u WHERE email IS NULL
  UNION ALL SELECT user_id, 'pwd_hash', 'NULL' FROM u WHERE pwd_hash IS NULL
  UNION ALL SELECT user_id, 'first_name', 'NULL' FROM u WHERE first_name IS NULL
  UNION ALL SELECT user_id, 'last_name', 'NULL' FROM u WHERE last_name IS NULL
  UNION ALL SELECT user_id, 'street_name', 'NULL' FROM u WHERE street_name IS NULL
  UNION ALL SELECT user_id, 'street_number', 'NULL' FROM u WHERE street_number IS NULL
  UNION ALL SELECT user_id, 'postal_code', 'NULL' FROM u WHERE postal_code IS NULL
  UNION ALL SELECT user_id, 'city', 'NULL' FROM u WHERE city IS NULL
  UNION ALL SELECT user_id, 'country', 'NULL' FROM u WHERE country IS NULL
  UNION ALL SELECT user_id, 'user_type', 'NULL' FROM u WHERE user_type IS NULL
  UNION ALL SELECT user_id, 'email', 'LENGTH' FROM u WHERE length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
  UNION ALL SELECT user_id, 'first_name', 'LENGTH' FROM u WHERE length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
  UNION ALL SELECT user_id, 'last_name', 'LENGTH' FROM u WHERE length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
  UNION ALL SELECT user_id, 'street_name', 'LENGTH' FROM u WHERE length(street_name) + length(regexp_replace(street_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
  UNION ALL SELECT user_id, 'city', 'LENGTH' FROM u WHERE length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
  UNION ALL SELECT user_id, 'pwd_hash', 'LENGTH' FROM u WHERE length(pwd_hash) + length(regexp_replace(pwd_hash, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 128
  UNION ALL SELECT user_id, 'postal_code', 'LENGTH' FROM u WHERE length(postal_code) + length(regexp_replace(postal_code, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 30
  UNION ALL SELECT user_id, 'country', 'LENGTH' FROM u WHERE length(country) + length(regexp_replace(country, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 60
  UNION ALL SELECT user_id, 'salt', 'LENGTH' FROM u WHERE length(salt) + length(regexp_replace(salt, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 36
  UNION ALL SELECT user_id, 'user_type', 'VALUE' FROM u WHERE user_type NOT IN ('A', 'C')
  UNION ALL SELECT user_id, 'street_number', 'VALUE' FROM u WHERE street_number NOT BETWEEN -32768 AND 32767)
SELECT DISTINCT user_id, column_name, rule FROM r
