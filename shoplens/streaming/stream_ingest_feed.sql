SELECT * FROM feed_events
