-- The landed records, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM raw_events
