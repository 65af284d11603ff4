-- The polls that show a channel's newest video.
-- uses: listed_videos
SELECT * FROM listed_videos WHERE place = 1
