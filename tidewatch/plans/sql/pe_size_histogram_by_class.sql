-- Executables per class over 50 shared equal-width bins of log10 size.
WITH x AS (SELECT label, log10(general.size::DOUBLE) AS x FROM pe_records
           WHERE label IN (0, 1) AND general.size > 0),
r AS (SELECT min(x) AS mn, max(x) AS mx FROM x),
b AS (
  SELECT x.label, r.mn, r.mx,
         CASE WHEN r.mn = r.mx THEN 0
              ELSE (SELECT count(*) FROM range(1, 50) t(i) WHERE x.x >= r.mn + i * ((r.mx - r.mn) / 50.0)) END AS bin
  FROM x, r
)
SELECT label, bin::INTEGER AS bin,
       CASE WHEN mn = mx THEN mn ELSE mn + bin * ((mx - mn) / 50.0) END AS lo,
       CASE WHEN mn = mx THEN mx WHEN bin = 49 THEN mx ELSE mn + (bin + 1) * ((mx - mn) / 50.0) END AS hi,
       count(*) AS rows
FROM b GROUP BY label, bin, mn, mx
