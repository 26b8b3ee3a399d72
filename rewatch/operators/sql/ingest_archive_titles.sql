WITH ruled AS (
  SELECT archive_id, name,
    CASE
      WHEN expires_at > TIMESTAMP '2025-07-01 00:00:00'
        AND (released_at <= TIMESTAMP '2025-07-01 00:00:00' OR expires_at <= released_at + INTERVAL 7 DAY)
        THEN 'archive_dates'
      WHEN archive_id IS NULL OR name IS NULL OR name = '' OR description IS NULL OR description = ''
        OR duration_min IS NULL OR released_at IS NULL OR expires_at IS NULL
        OR origin_country IS NULL OR origin_country = '' OR multi_language IS NULL OR multi_language = ''
        OR video_type IS NULL OR video_type = '' THEN 'not_null'
      WHEN length(name) > 255 OR length(description) > 512 OR length(origin_country) > 128
        OR length(multi_language) > 1 OR length(video_type) > 8 THEN 'length'
      WHEN multi_language NOT IN ('N', 'Y') OR video_type NOT IN ('Movie', 'Episode') THEN 'domain'
    END AS early
  FROM archived_titles
),
lowest AS (SELECT name, min(archive_id) AS lo FROM ruled WHERE early IS NULL GROUP BY name),
decided AS (
  SELECT r.archive_id,
         coalesce(r.early, CASE WHEN r.archive_id <> l.lo THEN 'unique_name' END) AS rule
  FROM ruled r LEFT JOIN lowest l ON r.early IS NULL AND r.name = l.name
)
SELECT archive_id, rule IS NULL AS accepted, rule,
       CASE WHEN rule = 'archive_dates' THEN -20106 END::INTEGER AS error_code
FROM decided
