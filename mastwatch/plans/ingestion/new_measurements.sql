-- The measurements that ingestion adds, with the position of the message that brought each.
-- uses: stream_dedup_messages
SELECT * FROM stream_dedup_messages ANTI JOIN cell_metrics USING (cell_id, event_ts)
