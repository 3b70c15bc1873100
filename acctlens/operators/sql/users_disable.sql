-- The accounts snapshot after the disable calls.
SELECT DISTINCT u.user_id,
       CASE WHEN u.user_id IN (SELECT user_id FROM account_calls
                               WHERE proc = 'disable_user' AND user_id IS NOT NULL)
            THEN false ELSE u.is_active END AS is_active
FROM users u
