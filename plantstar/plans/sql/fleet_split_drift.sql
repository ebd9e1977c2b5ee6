-- Distance between the values of validation or test trucks and those of training trucks, column by column.
WITH readouts AS (
  SELECT * EXCLUDE (vehicle_id, time_step) FROM (SELECT DISTINCT ON (vehicle_id, time_step) * FROM fleet_readouts)
), numbers AS (
  SELECT split, column_name,
         CASE WHEN column_name <> 'sensor_459_8' OR regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN nullif(CAST(trim(v) AS DOUBLE), 'nan') END AS v
  FROM (SELECT split, CAST(COLUMNS('sensor_.*') AS VARCHAR) FROM readouts)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('sensor_.*')))
), words AS (
  SELECT split, column_name, lower(trim(v)) AS v FROM fleet_specs UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('spec_.*')))
), sides AS (SELECT unnest(['validation', 'test']) AS other
), sizes AS (
  SELECT other, column_name, count(v) FILTER (split = 'train') AS train_values, count(v) FILTER (split = other) AS split_values,
         count(*) FILTER (split = 'train' AND v IS NULL) AS train_missing,
         count(*) FILTER (split = other AND v IS NULL) AS split_missing
  FROM (SELECT split, column_name, CAST(v AS VARCHAR) AS v FROM numbers UNION ALL FROM words), sides GROUP BY ALL
), steps AS (
  SELECT other, column_name, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = other) AS b
  FROM numbers, sides WHERE v IS NOT NULL GROUP BY ALL
), far AS (
  SELECT other, column_name, max(abs(x / nullif(train_values, 0) - y / nullif(split_values, 0))) AS drift FROM (
    SELECT other, column_name, sum(a) OVER w AS x, sum(b) OVER w AS y FROM steps
    WINDOW w AS (PARTITION BY other, column_name ORDER BY v)) JOIN sizes USING (other, column_name) GROUP BY ALL
  UNION ALL
  SELECT other, column_name, sum(abs(a / nullif(train_values, 0) - b / nullif(split_values, 0))) / 2 FROM (
    SELECT other, column_name, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = other) AS b
    FROM words, sides WHERE v IS NOT NULL GROUP BY ALL) JOIN sizes USING (other, column_name) GROUP BY ALL
)
SELECT other AS split, column_name, train_values, split_values, train_missing, split_missing, drift
FROM sizes LEFT JOIN far USING (other, column_name)
