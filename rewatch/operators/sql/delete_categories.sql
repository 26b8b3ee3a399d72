WITH listed AS (SELECT * FROM (VALUES (37), (41), (42), (43)) AS v(category_id)),
flagged AS (
  SELECT category_id,
         category_id IN (SELECT category_id FROM video_categories WHERE category_id IS NOT NULL
                         UNION ALL SELECT category_id FROM show_categories WHERE category_id IS NOT NULL) AS used
  FROM listed
)
SELECT f.category_id::BIGINT AS category_id, NOT f.used AS deleted,
       CASE WHEN f.used THEN 0
            ELSE (SELECT count(*) FROM user_categories u WHERE u.category_id = f.category_id) END::BIGINT
         AS followers_removed
FROM flagged f
