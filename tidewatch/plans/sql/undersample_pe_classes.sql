-- Both classes cut to the smaller class size by a seeded hash of sha256.
WITH r AS (
  SELECT source_file, line_no, sha256, label,
         ('0x' || substr(md5(sha256 || ':42'), 1, 15))::BIGINT AS h
  FROM pe_records WHERE label IN (0, 1)
),
c AS (SELECT label, count(*) AS n FROM r GROUP BY 1),
m AS (SELECT min(n) AS m FROM c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, source_file, line_no) AS rn FROM r)
SELECT source_file, line_no, sha256, label FROM ranked WHERE rn <= (SELECT m FROM m)
  OR (SELECT count(*) FROM c) < 2
