WITH top AS (
  SELECT max(id) AS m FROM (SELECT video_id AS id FROM videos UNION ALL SELECT archive_id FROM archived_titles)
),
batch AS (
  SELECT video_id, released_at, name FROM videos
  WHERE video_id IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL)
)
SELECT video_id AS old_id,
       (SELECT m FROM top) + row_number() OVER (ORDER BY released_at NULLS FIRST, name NULLS FIRST, video_id) AS new_id
FROM batch
