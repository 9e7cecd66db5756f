-- Shape of the raw flow table.
SELECT (SELECT count(*) FROM flow_records) AS rows,
       (SELECT count(*)::INTEGER FROM information_schema.columns WHERE table_name = 'flow_records') AS columns,
       (SELECT count(*)::INTEGER FROM information_schema.columns WHERE table_name = 'flow_records'
          AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
               OR data_type LIKE 'DECIMAL%')) AS numeric_columns,
       (SELECT list(column_name ORDER BY column_name) FROM information_schema.columns
          WHERE table_name = 'flow_records' AND data_type = 'VARCHAR') AS text_columns
