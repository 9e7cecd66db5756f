-- Landing hours, their rows, and the second-newest as retraining target.
WITH h AS (SELECT date, hour, count(*) AS rows FROM flow_lake GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY date DESC, hour DESC) AS rn, count(*) OVER () AS n FROM h)
SELECT date, hour, rows, (rn = 2 AND n >= 2) AS is_target FROM r
