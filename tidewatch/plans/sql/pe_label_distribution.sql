-- Records per raw label value with percentage shares.
SELECT label, count(*) AS rows, round(100.0 * count(*) / (SELECT count(*) FROM pe_records), 2) AS percent
FROM pe_records GROUP BY 1
