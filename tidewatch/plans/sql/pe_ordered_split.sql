-- 70/15/15 split of labelled lines by position in (source_file, line_no) order.
WITH lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM pe_records)
  WHERE rn <= 25000 AND label IN (0, 1)
),
sp AS (
  SELECT *, CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY source_file, line_no) - 1 AS pos, count(*) OVER () AS n FROM lab)
)
SELECT source_file, line_no, sha256, label, split FROM sp
