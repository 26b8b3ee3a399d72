SELECT viewing_id, rule IS NULL AS accepted, rule,
       CASE WHEN rule = 'future' THEN -20108 END::INTEGER AS error_code
FROM (
  SELECT v.viewing_id,
    CASE
      WHEN v.viewed_at > TIMESTAMP '2025-07-01 00:00:00' THEN 'future'
      WHEN (v.video_id IS NULL) = (v.archive_id IS NULL) THEN 'exclusive_refs'
      WHEN (v.video_id IS NOT NULL AND v.video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))
        OR (v.archive_id IS NOT NULL
            AND v.archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL))
        OR (v.user_id IS NOT NULL AND v.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
        THEN 'foreign_key'
    END AS rule
  FROM viewings v
)
