SELECT * FROM top_likes_per_hour
