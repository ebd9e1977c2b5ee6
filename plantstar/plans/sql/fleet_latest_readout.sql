-- Each truck's readout with the greatest time step.
SELECT DISTINCT vehicle_id, split, time_step, sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0
FROM fleet_readouts
QUALIFY time_step = max(time_step) OVER (PARTITION BY vehicle_id)
