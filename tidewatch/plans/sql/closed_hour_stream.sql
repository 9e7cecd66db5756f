-- Landing hours that are complete: all but the newest, with their rows, labelled rows and attacks.
SELECT date, hour, count(*) AS rows, count(*) FILTER (label IN (0, 1)) AS labelled,
       count(*) FILTER (label = 1) AS attacks
FROM flow_lake
WHERE (date, hour) < (SELECT (date, hour) FROM flow_lake ORDER BY date DESC, hour DESC LIMIT 1)
GROUP BY ALL
