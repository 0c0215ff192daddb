-- Sessions without the lookup or channel labels.
SELECT dt, session_id, user_pseudo_id, country, region, city, engaged, is_new_user, transactions, revenue, ts
FROM {{classified_sessions}} AS c
