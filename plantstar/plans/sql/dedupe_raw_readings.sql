-- Rows in and distinct rows out of each raw reading table.
SELECT 'fleet_readouts' AS table_name, (SELECT count(*) FROM fleet_readouts) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_readouts)) AS rows_out,
       (SELECT count(*) FROM fleet_readouts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_readouts)) AS removed
UNION ALL
SELECT 'compressor_readings', (SELECT count(*) FROM compressor_readings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM compressor_readings)),
       (SELECT count(*) FROM compressor_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM compressor_readings))
UNION ALL
SELECT 'pump_readings', (SELECT count(*) FROM pump_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM pump_readings)),
       (SELECT count(*) FROM pump_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pump_readings))
UNION ALL
SELECT 'mill_readings', (SELECT count(*) FROM mill_readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM mill_readings)),
       (SELECT count(*) FROM mill_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mill_readings))
