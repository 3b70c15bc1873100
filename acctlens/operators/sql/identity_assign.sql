-- New account ids for sign-up calls after the greatest existing id.
SELECT call_id,
       CAST(coalesce((SELECT max(user_id) FROM users), 0)
            + row_number() OVER (ORDER BY called_at, call_id) AS BIGINT) AS new_user_id
FROM account_calls WHERE proc = 'add_user'
