-- The first 14 truck sensor columns in stored order.
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, substr(column_name, 8) AS sensor
FROM information_schema.columns
WHERE table_name = 'fleet_readouts' AND column_name LIKE 'sensor\_%' ESCAPE '\'
QUALIFY position <= 14
