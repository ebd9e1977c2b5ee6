-- The registry plus one row per pump id it lacks, keyed above its largest key in order of first appearance.
WITH seen AS (
  SELECT CAST(pump_id AS VARCHAR) AS pid, min(pos) AS first_position
  FROM (SELECT row_number() OVER () - 1 AS pos, pump_id FROM pump_readings) WHERE pump_id IS NOT NULL GROUP BY pump_id
), fresh AS (
  SELECT * FROM seen s WHERE NOT EXISTS (SELECT 1 FROM asset_registry r WHERE r.source_system = 'Pump' AND r.pump_id = s.pid)
)
SELECT equipment_key, pump_id, equipment_type, manufacturer, source_system FROM asset_registry
UNION ALL
SELECT CAST((SELECT max(equipment_key) FROM asset_registry) + row_number() OVER (ORDER BY first_position, pid) AS INTEGER),
       pid, 'IndustrialPump', 'Grundfos', 'Pump'
FROM fresh
