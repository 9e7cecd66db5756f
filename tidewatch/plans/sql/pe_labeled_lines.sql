-- Labelled lines among the first 25,000 of each file.
WITH lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM pe_records)
  WHERE rn <= 25000 AND label IN (0, 1)
)
SELECT source_file, line_no, sha256, label FROM lab
