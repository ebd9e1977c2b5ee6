-- Mean share of every usage bin among repaired and unrepaired trucks, by their latest readout.
WITH latest AS (
  SELECT vehicle_id, split, CAST(COLUMNS('sensor_(167|272|291|158|459|397)_.*') AS VARCHAR) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step DESC) AS k FROM fleet_readouts) WHERE k = 1
), outcome AS (
  SELECT vehicle_id, split, CASE WHEN bool_and(f) = bool_or(f) THEN bool_and(f) END AS failed FROM (
    SELECT vehicle_id, 'train' AS split, in_study_repair <> 0 AS f FROM fleet_tte
    UNION ALL SELECT vehicle_id, split, class_label <> 0 FROM fleet_labels WHERE split <> 'train') GROUP BY ALL
), bins AS (
  SELECT vehicle_id, split, split_part(sensor, '_', 2) AS variable, CAST(split_part(sensor, '_', 3) AS INTEGER) AS bin,
         CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?') AND
                   (sensor <> 'sensor_459_8' OR NOT contains(v, 'e')) THEN CAST(trim(v) AS DOUBLE) END AS v
  FROM latest UNPIVOT INCLUDE NULLS (v FOR sensor IN (COLUMNS('sensor_.*')))
), whole AS (
  SELECT vehicle_id, split, variable, sum(v) AS total FROM bins GROUP BY ALL HAVING count(v) = count(*) AND sum(v) <> 0
), used AS (
  SELECT variable, bin, failed, v / total AS share FROM bins JOIN whole USING (vehicle_id, split, variable)
  JOIN outcome USING (vehicle_id, split) WHERE failed IS NOT NULL
)
SELECT b.variable, b.bin, count(share) FILTER (failed) AS repaired_trucks, count(share) FILTER (NOT failed) AS unrepaired_trucks,
       avg(share) FILTER (failed) AS repaired_share, avg(share) FILTER (NOT failed) AS unrepaired_share
FROM (SELECT DISTINCT variable, bin FROM bins) b LEFT JOIN used USING (variable, bin) GROUP BY b.variable, b.bin
