-- Kaplan-Meier estimate of truck survival, over all trucks and by specification value.
WITH v AS (
  SELECT t.vehicle_id, length_of_study_time_step AS time_step, in_study_repair <> 0 AS event, s.* EXCLUDE (vehicle_id, split)
  FROM fleet_tte t LEFT JOIN fleet_specs s USING (vehicle_id)
  WHERE NOT isnan(length_of_study_time_step) AND NOT isnan(in_study_repair)
), g AS (
  SELECT 'all' AS spec, CAST(NULL AS VARCHAR) AS spec_value, time_step, event FROM v
  UNION ALL SELECT spec, lower(trim(spec_value)), time_step, event
  FROM v UNPIVOT INCLUDE NULLS (spec_value FOR spec IN (COLUMNS('spec_.*')))
), x AS (
  SELECT spec, spec_value, time_step, count(*) AS n, count(*) FILTER (event) AS repairs FROM g GROUP BY ALL
), a AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY spec, spec_value ORDER BY time_step DESC) AS BIGINT) AS at_risk FROM x
)
SELECT spec, spec_value, time_step, at_risk, repairs,
       product(1 - repairs / at_risk) OVER (PARTITION BY spec, spec_value ORDER BY time_step) AS survival
FROM a WHERE repairs > 0
