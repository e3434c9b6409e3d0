-- The stored events, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at) FROM stored_events
