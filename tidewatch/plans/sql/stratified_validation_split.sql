-- Per class, round(0.2 n) training rows with the smallest seeded hash become validation.
WITH t AS (
  SELECT flow_id, processing_time, label, ('0x' || substr(md5(flow_id::VARCHAR || ':42'), 1, 15))::BIGINT AS h
  FROM flow_lake WHERE flow_id IS NOT NULL AND label IS NOT NULL
    AND date < (SELECT max(date) FROM flow_lake WHERE flow_id IS NOT NULL AND label IS NOT NULL)
),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, processing_time) AS rn,
             count(*) OVER (PARTITION BY label) AS n FROM t)
SELECT flow_id, processing_time, label,
       CASE WHEN rn <= round(0.2::DOUBLE * n) THEN 'validation' ELSE 'train' END AS split
FROM r
