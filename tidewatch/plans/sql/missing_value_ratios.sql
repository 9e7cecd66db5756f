-- The ten raw flow columns with the largest share of nulls (and NaN for doubles).
WITH nulls AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flow_records)
  ON COLUMNS(*) INTO NAME column_name VALUE n_null
),
nans AS (
  UNPIVOT (SELECT sum(CASE WHEN COLUMNS(lambda c: c IN ('dur', 'sbytes', 'dbytes', 'sload',
      'dload', 'sjit', 'djit', 'sintpkt', 'dintpkt', 'tcprtt', 'synack', 'ackdat',
      'ct_flw_http_mthd', 'is_ftp_login'))::VARCHAR = 'nan' THEN 1 ELSE 0 END) FROM flow_records)
  ON COLUMNS(*) INTO NAME column_name VALUE n_nan
),
r AS (
  SELECT nulls.column_name,
         (n_null + coalesce(n_nan, 0))::DOUBLE / (SELECT count(*) FROM flow_records) AS missing_ratio
  FROM nulls LEFT JOIN nans USING (column_name)
)
SELECT column_name, missing_ratio, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY missing_ratio DESC, column_name ASC) AS rank
  FROM r WHERE missing_ratio > 0)
WHERE rank <= 10
