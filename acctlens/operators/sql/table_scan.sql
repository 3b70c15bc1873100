-- The accounts table with exact repeats collapsed.
SELECT DISTINCT * FROM users
