-- Every track with its number of logged events.
SELECT *, (SELECT count(*) FROM track_like_event e WHERE e.track_id = track.track_id) AS likes FROM track
