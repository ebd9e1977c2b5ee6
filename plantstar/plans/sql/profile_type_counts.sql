-- Columns of each raw table per Spark type name.
SELECT table_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       CAST(count(*) AS INTEGER) AS column_count
FROM information_schema.columns
WHERE table_name IN ('fleet_readouts', 'fleet_specs', 'fleet_labels', 'fleet_tte', 'compressor_readings',
                     'unit_incidents', 'pump_readings', 'mill_readings')
GROUP BY 1, 2
