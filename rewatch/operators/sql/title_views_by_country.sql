WITH v AS (SELECT DISTINCT * FROM viewings WHERE COALESCE(video_id, archive_id) IS NOT NULL)
SELECT COALESCE(v.video_id, v.archive_id) AS title_id, u.country, COUNT(*)::BIGINT AS views
FROM v LEFT JOIN users u ON u.user_id = v.user_id GROUP BY 1, 2
