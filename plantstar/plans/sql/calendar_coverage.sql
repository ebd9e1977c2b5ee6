-- Coverage of the calendar a whole load writes: 2020-2026 plus the machine's hourly and the pumps'
-- per-minute synthetic hours from 2024-01-01.
WITH n AS (SELECT (SELECT count(*) FROM mill_readings) AS mill_rows, (SELECT count(*) FROM pump_readings) AS pump_rows),
e AS (
  SELECT greatest(TIMESTAMP '2026-12-31 23:00:00',
                  date_trunc('hour', TIMESTAMP '2024-01-01 00:00:00' + to_hours(greatest(mill_rows - 1, 0))),
                  date_trunc('hour', TIMESTAMP '2024-01-01 00:00:00' + to_minutes(greatest(pump_rows - 1, 0)))) AS last
  FROM n
)
SELECT CAST(date_diff('hour', TIMESTAMP '2020-01-01 00:00:00', last) + 1 AS BIGINT) AS total_hours,
       2020 AS earliest_year, CAST(year(last) AS INTEGER) AS latest_year, 2020010100 AS min_key,
       CAST(strftime(last, '%Y%m%d%H') AS INTEGER) AS max_key, TIMESTAMP '2020-01-01 00:00:00' AS earliest, last AS latest
FROM e
