WITH once AS (SELECT DISTINCT ON (viewing_id) * FROM viewings ORDER BY viewing_id)
SELECT viewing_id, video_id, archive_id, user_id, viewed_at
FROM once v
WHERE NOT coalesce(v.viewed_at > TIMESTAMP '2025-07-01 00:00:00', false)
  AND (v.video_id IS NULL) <> (v.archive_id IS NULL)
  AND NOT ((v.video_id IS NOT NULL AND v.video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))
        OR (v.archive_id IS NOT NULL
            AND v.archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL))
        OR (v.user_id IS NOT NULL AND v.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)))
