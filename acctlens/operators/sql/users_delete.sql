-- Outcome of each distinct account named by a delete call.
SELECT DISTINCT c.user_id,
       CASE WHEN c.user_id NOT IN (SELECT user_id FROM users) THEN 'NOT_FOUND'
            WHEN c.user_id IN (SELECT user_id FROM shop_orders WHERE user_id IS NOT NULL) THEN 'REFUSED'
            ELSE 'DELETED' END AS outcome
FROM account_calls c WHERE c.proc = 'delete_user' AND c.user_id IS NOT NULL
