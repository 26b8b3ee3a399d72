WITH decided AS (
  SELECT show_id,
    CASE
      WHEN show_id IS NULL OR coalesce(name, '') = '' OR coalesce(description, '') = '' OR released_at IS NULL
        OR expires_at IS NULL OR coalesce(origin_country, '') = '' OR coalesce(multi_language, '') = ''
        OR coalesce(status, '') = '' THEN 'not_null'
      WHEN length(name) > 255 OR length(description) > 512 OR length(origin_country) > 128
        OR length(multi_language) > 1 OR length(status) > 8 THEN 'length'
      WHEN multi_language NOT IN ('N', 'Y') OR status NOT IN ('ACTIVE', 'ARCHIVE') THEN 'domain'
      WHEN expires_at <= released_at THEN 'date_order'
    END AS rule
  FROM shows
),
links AS (
  SELECT 'show_episodes' AS table_name, false AS keyed, true AS titled, show_id, NULL AS user_id, video_id, archive_id, NULL AS category_id,
    concat_ws('|', coalesce(show_id::VARCHAR, ''), coalesce(video_id::VARCHAR, ''), coalesce(archive_id::VARCHAR, '')) AS row_key FROM show_episodes
  UNION ALL
  SELECT 'subscriptions', true, false, show_id, user_id, NULL, NULL, NULL,
    concat_ws('|', coalesce(user_id::VARCHAR, ''), coalesce(show_id::VARCHAR, '')) FROM subscriptions
  UNION ALL
  SELECT 'user_categories', true, false, NULL, user_id, NULL, NULL, category_id,
    concat_ws('|', coalesce(user_id::VARCHAR, ''), coalesce(category_id::VARCHAR, '')) FROM user_categories
  UNION ALL
  SELECT 'video_categories', false, true, NULL, NULL, video_id, archive_id, category_id,
    concat_ws('|', coalesce(video_id::VARCHAR, ''), coalesce(archive_id::VARCHAR, ''), coalesce(category_id::VARCHAR, '')) FROM video_categories
  UNION ALL
  SELECT 'show_categories', true, false, show_id, NULL, NULL, NULL, category_id,
    concat_ws('|', coalesce(show_id::VARCHAR, ''), coalesce(category_id::VARCHAR, '')) FROM show_categories
),
checked AS (
  SELECT table_name, row_key, keyed,
    CASE
      WHEN titled AND (video_id IS NULL) = (archive_id IS NULL) THEN 'exclusive_refs'
      WHEN (show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM decided WHERE rule IS NULL))
        OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
        OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories))
        OR (video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos))
        OR (archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_titles)) THEN 'foreign_key'
    END AS failed
  FROM links
)
SELECT 'shows' AS table_name, show_id::VARCHAR AS row_key, 1::BIGINT AS rows, (rule IS NULL)::BIGINT AS accepted, rule FROM decided
UNION ALL
SELECT table_name, row_key, count(*),
  CASE WHEN any_value(failed) IS NOT NULL THEN 0 WHEN any_value(keyed) THEN 1 ELSE count(*) END,
  coalesce(any_value(failed), CASE WHEN any_value(keyed) AND count(*) > 1 THEN 'primary_key' END)
FROM checked GROUP BY table_name, row_key
