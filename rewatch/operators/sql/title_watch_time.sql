WITH seen AS (
  SELECT DISTINCT viewing_id, coalesce(video_id, archive_id) AS title_id, user_id, viewed_at
  FROM viewings WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
followed AS (
  SELECT title_id, date_diff('second', viewed_at, lead(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at, viewing_id)) AS gap FROM seen),
titles AS (
  SELECT video_id AS title_id, name, duration_min FROM videos
  UNION ALL
  SELECT archive_id, name, duration_min FROM archived_titles WHERE archive_id NOT IN (SELECT video_id FROM videos)),
lasted AS (
  SELECT title_id, name, duration_min * 60 AS full_s, least(coalesce(gap, duration_min * 60), duration_min * 60) AS s
  FROM followed JOIN titles USING (title_id) WHERE duration_min > 0)
SELECT title_id, name, count(*) AS views, sum(s)::DOUBLE / 60 AS minutes,
       count(*) FILTER (WHERE s = full_s) AS completed, sum(s)::DOUBLE / (count(*) * full_s) AS completion
FROM lasted GROUP BY title_id, name, full_s
