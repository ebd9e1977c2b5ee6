-- Consecutive distinct readout steps of a truck more than 50 apart.
WITH s AS (SELECT DISTINCT vehicle_id, time_step FROM fleet_readouts),
l AS (SELECT vehicle_id, time_step, lag(time_step) OVER (PARTITION BY vehicle_id ORDER BY time_step) AS prev FROM s)
SELECT vehicle_id, prev AS gap_start, time_step AS gap_end, time_step - prev AS gap FROM l WHERE time_step - prev > 50
