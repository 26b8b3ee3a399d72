WITH listed AS (SELECT DISTINCT show_id FROM shows WHERE status = 'ARCHIVE'),
flagged AS (
  SELECT show_id, show_id IN (SELECT show_id FROM show_categories WHERE show_id IS NOT NULL) AS linked FROM listed
)
SELECT f.show_id, NOT f.linked AS deleted,
       CASE WHEN f.linked THEN 0 ELSE (SELECT count(*) FROM show_episodes e WHERE e.show_id = f.show_id) END::BIGINT
         AS episodes_removed,
       CASE WHEN f.linked THEN 0 ELSE (SELECT count(*) FROM subscriptions s WHERE s.show_id = f.show_id) END::BIGINT
         AS subscriptions_removed
FROM flagged f
