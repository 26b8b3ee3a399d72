SELECT video_id, rule IS NULL AS accepted, rule,
       CASE rule WHEN 'short_availability' THEN -20109 WHEN 'future_release' THEN -20110 END::INTEGER AS error_code
FROM (
  SELECT video_id,
    CASE
      WHEN expires_at <= released_at + INTERVAL 7 DAY THEN 'short_availability'
      WHEN released_at > TIMESTAMP '2025-07-01 00:00:00' THEN 'future_release'
      WHEN video_id IS NULL OR name IS NULL OR name = '' OR description IS NULL OR description = ''
        OR duration_min IS NULL OR released_at IS NULL OR expires_at IS NULL
        OR origin_country IS NULL OR origin_country = '' OR multi_language IS NULL OR multi_language = ''
        OR video_type IS NULL OR video_type = '' THEN 'not_null'
      WHEN length(name) > 255 OR length(description) > 512 OR length(origin_country) > 128
        OR length(multi_language) > 1 OR length(video_type) > 8 THEN 'length'
      WHEN multi_language NOT IN ('N', 'Y') OR video_type NOT IN ('Movie', 'Episode') THEN 'domain'
      WHEN expires_at <= released_at THEN 'date_order'
    END AS rule
  FROM videos
)
