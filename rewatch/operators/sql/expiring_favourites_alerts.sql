SELECT DISTINCT f.user_id, vi.video_id, vi.name, vi.expires_at,
       EXISTS (SELECT 1 FROM viewings w WHERE w.user_id = f.user_id AND (w.video_id = vi.video_id OR w.archive_id = vi.video_id)) AS watched
FROM favourites f JOIN videos vi ON vi.video_id = f.video_id
WHERE vi.expires_at > TIMESTAMP '2025-07-01 00:00:00' AND vi.expires_at <= TIMESTAMP '2025-07-04 00:00:00'
