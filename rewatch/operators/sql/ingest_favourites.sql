WITH checked AS (
  SELECT f.user_id,
         ((f.video_id IS NULL) = (f.archive_id IS NULL))
         OR (f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
         OR (f.video_id IS NOT NULL AND f.video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))
         OR (f.archive_id IS NOT NULL
             AND f.archive_id NOT IN (SELECT archive_id FROM archived_titles WHERE archive_id IS NOT NULL)) AS bad_ref
  FROM favourites f
),
per_user AS (
  SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE bad_ref) AS rejected_refs,
         count(*) FILTER (WHERE NOT bad_ref) AS valid
  FROM checked GROUP BY user_id
)
SELECT user_id, rows, rejected_refs, least(valid, 300) AS accepted, valid - least(valid, 300) AS rejected_cap
FROM per_user
