-- Mean vibration over each pump's last 60 readings.
WITH p AS (
  SELECT row_number() OVER () - 1 AS position, pump_id, vibration FROM pump_readings
)
SELECT pump_id, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(position) AS event_ts, vibration,
       avg(vibration) OVER w AS rolling_vibration, CAST(count(*) OVER w AS INTEGER) AS window_rows
FROM p WINDOW w AS (PARTITION BY pump_id ORDER BY position ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
