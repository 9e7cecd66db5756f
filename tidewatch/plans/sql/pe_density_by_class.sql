-- Gaussian kernel density of log10 size per class on a 100-point grid.
WITH x AS (SELECT label, log10(general.size::DOUBLE) AS x FROM pe_records
           WHERE label IN (0, 1) AND general.size > 0),
r AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM x),
c AS (SELECT label, count(*) AS nc, stddev_samp(x) AS sc FROM x GROUP BY 1),
cb AS (SELECT label, nc, sc * pow(nc::DOUBLE, -0.2) AS h FROM c WHERE nc >= 2 AND sc > 0),
g AS (SELECT i AS grid_index, CASE WHEN i = 99 THEN mx ELSE mn + i * ((mx - mn) / 99.0) END AS g, n
      FROM range(0, 100) t(i), r)
SELECT cb.label, g.grid_index::INTEGER AS grid_index, g.g AS x,
       cb.nc / g.n / (cb.nc * cb.h) * sum(exp(-0.5 * ((g.g - x.x) / cb.h) * ((g.g - x.x) / cb.h)) / sqrt(2 * pi())) AS density
FROM x JOIN cb USING (label) CROSS JOIN g
GROUP BY cb.label, g.grid_index, g.g, g.n, cb.nc, cb.h
