WITH links AS (
  SELECT 'viewings' AS table_name, video_id AS v, archive_id AS a FROM viewings
  UNION ALL SELECT 'show_episodes', video_id, archive_id FROM show_episodes
  UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
  UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
),
refs AS (
  SELECT table_name, v, a, count(*) AS row_count, CASE WHEN v IS NULL OR a IS NULL OR v = a THEN coalesce(v, a) END AS title
  FROM links GROUP BY table_name, v, a
),
placed AS (
  SELECT *, title IS NOT NULL AND title IN (SELECT video_id FROM videos) AS live,
    title IS NOT NULL AND title IN (SELECT archive_id FROM archived_titles) AS archived
  FROM refs
),
decided AS (
  SELECT *, CASE
    WHEN live AND archived THEN CASE WHEN v IS NULL OR a IS NULL THEN 'kept' ELSE 'unrepairable' END
    WHEN live THEN CASE WHEN a IS NULL THEN 'kept' ELSE 'repointed' END
    WHEN archived THEN CASE WHEN v IS NULL THEN 'kept' ELSE 'repointed' END
    ELSE 'unrepairable' END AS action
  FROM placed
)
SELECT table_name, concat(coalesce(v::VARCHAR, ''), '|', coalesce(a::VARCHAR, '')) AS old_refs,
  CASE WHEN action = 'repointed' THEN CASE WHEN live THEN title END ELSE v END AS video_id,
  CASE WHEN action = 'repointed' THEN CASE WHEN archived THEN title END ELSE a END AS archive_id, action, row_count
FROM decided
