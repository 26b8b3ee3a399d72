WITH latest AS (
  SELECT user_id, arg_max(newsletter, (changed_at, change_id)) AS flag, max(changed_at) AS changed_at
  FROM newsletter_changes WHERE newsletter IN ('Y', 'N') GROUP BY user_id)
SELECT u.user_id, CASE WHEN l.user_id IS NULL THEN u.newsletter ELSE l.flag END AS newsletter, l.changed_at
FROM users u LEFT JOIN latest l USING (user_id)
