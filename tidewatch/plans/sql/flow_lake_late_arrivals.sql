-- Per landing hour: rows, parsed rows, flows older than an hour on landing, largest lag.
SELECT date, hour, count(*) AS rows, count(flow_id) AS parsed,
       count(*) FILTER (WHERE stime IS NOT NULL AND epoch_us(processing_time) / 1e6 - stime > 3600) AS late,
       floor(max(CASE WHEN stime IS NOT NULL THEN epoch_us(processing_time) / 1e6 - stime END))::BIGINT AS max_lag_seconds
FROM flow_lake GROUP BY 1, 2
