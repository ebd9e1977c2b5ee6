-- Registry rows of source 'Pump' with natural id '1'.
SELECT equipment_key, source_system, pump_id AS natural_id, equipment_type, manufacturer
FROM asset_registry WHERE source_system = 'Pump' AND pump_id = '1'
