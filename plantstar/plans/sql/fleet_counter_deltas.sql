-- Per truck readout and counter: value, increase since the previous readout, and step gap.
WITH d AS (
  SELECT DISTINCT ON (vehicle_id, time_step) vehicle_id, time_step, sensor_171_0, sensor_666_0, sensor_427_0,
         sensor_837_0, sensor_309_0, sensor_835_0, sensor_370_0, sensor_100_0
  FROM fleet_readouts
), u AS (
  SELECT vehicle_id, time_step, c.counter, CASE WHEN isnan(c.v) THEN NULL ELSE c.v END AS value
  FROM d, LATERAL (VALUES ('171_0', sensor_171_0), ('666_0', sensor_666_0), ('427_0', sensor_427_0),
    ('837_0', sensor_837_0), ('309_0', sensor_309_0), ('835_0', sensor_835_0), ('370_0', sensor_370_0),
    ('100_0', sensor_100_0)) AS c(counter, v)
)
SELECT vehicle_id, time_step, counter, value,
       value - lag(value) OVER (PARTITION BY vehicle_id, counter ORDER BY time_step) AS delta,
       time_step - lag(time_step) OVER (PARTITION BY vehicle_id, counter ORDER BY time_step) AS step_gap
FROM u
