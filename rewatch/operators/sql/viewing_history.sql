WITH v AS (SELECT DISTINCT * FROM viewings WHERE user_id IS NOT NULL)
SELECT v.user_id, v.viewing_id, v.viewed_at, COALESCE(v.video_id, v.archive_id) AS title_id,
       CASE WHEN vi.video_id IS NOT NULL THEN vi.name ELSE a.name END AS name,
       ROW_NUMBER() OVER (PARTITION BY v.user_id ORDER BY v.viewed_at DESC NULLS LAST, v.viewing_id DESC)::INTEGER AS position
FROM v LEFT JOIN videos vi ON vi.video_id = COALESCE(v.video_id, v.archive_id)
LEFT JOIN archived_titles a ON a.archive_id = COALESCE(v.video_id, v.archive_id)
