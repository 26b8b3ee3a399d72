WITH keyed AS (
  SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM users WHERE email IS NOT NULL
),
ids AS (
  SELECT DISTINCT k.user_id FROM keyed k JOIN (SELECT e, min(user_id) AS lo FROM keyed GROUP BY e) m ON k.e = m.e
  WHERE k.user_id > m.lo
)
SELECT 'users' AS table_name, count(*)::BIGINT AS removed, 0::BIGINT AS anonymised
FROM users WHERE user_id IN (SELECT user_id FROM ids)
UNION ALL
SELECT 'user_categories', count(*), 0 FROM user_categories WHERE user_id IN (SELECT user_id FROM ids)
UNION ALL
SELECT 'favourites', count(*), 0 FROM favourites WHERE user_id IN (SELECT user_id FROM ids)
UNION ALL
SELECT 'subscriptions', count(*), 0 FROM subscriptions WHERE user_id IN (SELECT user_id FROM ids)
UNION ALL
SELECT 'viewings', 0, count(*) FROM viewings WHERE user_id IN (SELECT user_id FROM ids)
