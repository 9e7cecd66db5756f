-- Every lake row of the newest landing hour.
SELECT * FROM flow_lake
WHERE (date, hour) = (SELECT (date, hour) FROM flow_lake ORDER BY date DESC, hour DESC LIMIT 1)
