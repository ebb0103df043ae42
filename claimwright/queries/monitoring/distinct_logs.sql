-- Each log record once, with the start of its five-minute bin.
SELECT DISTINCT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS bin_start FROM log_records
