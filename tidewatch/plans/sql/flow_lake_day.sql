-- Every lake row of the newest landing date.
SELECT * FROM flow_lake WHERE date = (SELECT max(date) FROM flow_lake)
