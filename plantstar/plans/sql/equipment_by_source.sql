-- Registered assets per source system.
SELECT source_system, count(*) AS equipment_count FROM asset_registry GROUP BY source_system
