SELECT show_id, COUNT(COALESCE(video_id, archive_id))::BIGINT AS episodes FROM show_episodes GROUP BY show_id
