-- Registry rows with an unknown source system.
SELECT equipment_key, source_system FROM asset_registry
WHERE source_system IS NOT NULL AND source_system NOT IN ('AI4I', 'SCANIA', 'MetroPT3', 'Pump')
