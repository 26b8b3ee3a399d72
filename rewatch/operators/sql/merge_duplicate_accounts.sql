WITH keyed AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM users),
owners AS (SELECT user_id, min(user_id) OVER (PARTITION BY e) AS kept FROM keyed WHERE e <> ''),
merged AS (SELECT kept, count(*) - 1 AS merged FROM owners GROUP BY kept HAVING count(*) > 1)
SELECT kept AS user_id, merged,
  (SELECT count(DISTINCT viewing_id) FROM viewings v JOIN owners o USING (user_id) WHERE o.kept = m.kept) AS viewings,
  (SELECT count(*) FROM favourites v JOIN owners o USING (user_id) WHERE o.kept = m.kept) AS favourites,
  (SELECT count(DISTINCT category_id) FROM user_categories v JOIN owners o USING (user_id) WHERE o.kept = m.kept) AS categories,
  (SELECT count(DISTINCT show_id) FROM subscriptions v JOIN owners o USING (user_id) WHERE o.kept = m.kept) AS shows
FROM merged m
