-- Outcome of each set-password call against the issued reset codes.
WITH e AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS uid FROM users GROUP BY 1),
r AS (
  SELECT c.*, CASE WHEN c.user_id IS NOT NULL
                   THEN (SELECT max(u.user_id) FROM users u WHERE u.user_id = c.user_id)
                   ELSE e.uid END AS rid
  FROM account_calls c LEFT JOIN e ON e.k = lower(regexp_replace(c.email, '\s+$', ''))
  WHERE c.proc = 'forgot_password'),
codes AS (
  SELECT r.call_id AS code_call, lower(regexp_replace(r.token, '\s+$', '')) AS code, r.rid AS owner,
         u.email AS owner_email, r.called_at AS valid_from, r.called_at + INTERVAL 24 HOUR AS valid_to
  FROM r JOIN (SELECT DISTINCT user_id, email FROM users) u ON u.user_id = r.rid),
one AS (SELECT * FROM codes WHERE code_call IN (SELECT arg_min(code_call, (valid_from, code_call)) FROM codes GROUP BY code)),
s AS (
  SELECT c.call_id, c.called_at, c.email, o.*,
         o.code IS NOT NULL
           AND lower(regexp_replace(c.email, '\s+$', '')) = lower(regexp_replace(o.owner_email, '\s+$', ''))
           AND c.called_at BETWEEN o.valid_from AND o.valid_to AS ok
  FROM account_calls c LEFT JOIN one o ON o.code = lower(regexp_replace(c.token, '\s+$', ''))
  WHERE c.proc = 'set_password'),
f AS (
  SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY code, ok ORDER BY called_at, call_id) END AS k
  FROM s),
o AS (
  SELECT call_id, called_at,
         CASE WHEN code IS NULL THEN 'BAD_TOKEN'
              WHEN coalesce(lower(regexp_replace(email, '\s+$', '')) <> lower(regexp_replace(owner_email, '\s+$', '')), true) THEN 'WRONG_EMAIL'
              WHEN NOT ok THEN 'OUT_OF_WINDOW'
              WHEN k = 1 THEN 'ACCEPTED' ELSE 'USED' END AS outcome, owner
  FROM f)
SELECT call_id, outcome, CASE WHEN outcome = 'ACCEPTED' THEN owner END AS user_id,
       coalesce(outcome = 'ACCEPTED' AND row_number() OVER (
         PARTITION BY CASE WHEN outcome = 'ACCEPTED' THEN owner END, outcome = 'ACCEPTED'
         ORDER BY called_at DESC, call_id DESC) = 1, false) AS applied
FROM o
