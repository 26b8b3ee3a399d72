SELECT DISTINCT f.user_id, vi.video_id, vi.name, vi.expires_at
FROM favourites f JOIN videos vi ON vi.video_id = COALESCE(f.video_id, f.archive_id)
WHERE NOT EXISTS (SELECT 1 FROM viewings w WHERE w.user_id = f.user_id AND (w.video_id = vi.video_id OR w.archive_id = vi.video_id))
