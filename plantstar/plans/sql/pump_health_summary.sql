-- Per pump: readings, malfunction rate, and mean vibration and temperature by flag.
SELECT pump_id, count(*) AS rows, count(*) FILTER (WHERE maintenance_flag = 1) AS flagged_rows,
       CASE WHEN count(maintenance_flag) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE maintenance_flag = 1)) / count(maintenance_flag) END AS failure_rate,
       avg(vibration) FILTER (WHERE maintenance_flag = 0) AS vibration_normal,
       avg(vibration) FILTER (WHERE maintenance_flag = 1) AS vibration_failing,
       avg(temperature) FILTER (WHERE maintenance_flag = 0) AS temperature_normal,
       avg(temperature) FILTER (WHERE maintenance_flag = 1) AS temperature_failing
FROM pump_readings GROUP BY pump_id
