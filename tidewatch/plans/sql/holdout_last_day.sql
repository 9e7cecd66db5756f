-- The last landing day of labelled flows is test, earlier days train.
SELECT flow_id, processing_time, date, hour, label,
       CASE WHEN date = (SELECT max(date) FROM flow_lake WHERE flow_id IS NOT NULL AND label IS NOT NULL)
            THEN 'test' ELSE 'train' END AS split
FROM flow_lake WHERE flow_id IS NOT NULL AND label IS NOT NULL
