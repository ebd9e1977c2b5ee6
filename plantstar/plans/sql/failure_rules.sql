-- The documented machine failure rules against the recorded flags, per mode.
WITH r AS (
  SELECT *,
    CASE upper(trim(product_type)) WHEN 'L' THEN 11000.0 WHEN 'M' THEN 12000.0 WHEN 'H' THEN 13000.0 END AS osf_limit,
    torque_nm * rotational_speed_rpm * 2 * pi() / 60 AS power
  FROM mill_readings
), e AS (
  SELECT
    tool_wear_min IS NOT NULL AS twf_e, tool_wear_min BETWEEN 200 AND 240 AS twf_r, twf = 1 AS twf_c,
    air_temperature_k IS NOT NULL AND process_temperature_k IS NOT NULL AND rotational_speed_rpm IS NOT NULL AS hdf_e,
    (process_temperature_k - air_temperature_k) < 8.6 AND rotational_speed_rpm < 1380 AS hdf_r, hdf = 1 AS hdf_c,
    torque_nm IS NOT NULL AND rotational_speed_rpm IS NOT NULL AS pwf_e, power < 3500 OR power > 9000 AS pwf_r,
    pwf = 1 AS pwf_c,
    tool_wear_min IS NOT NULL AND torque_nm IS NOT NULL AND osf_limit IS NOT NULL AS osf_e,
    tool_wear_min * torque_nm > osf_limit AS osf_r, osf = 1 AS osf_c,
    rnf, machine_failure = 1 AS fail_c
  FROM r
), f AS (
  SELECT *, hdf_e AND pwf_e AND osf_e AND rnf IS NOT NULL AS fail_e,
         hdf_r OR pwf_r OR osf_r OR rnf = 1 AS fail_r
  FROM e
)
SELECT 'TWF' AS mode, count(*) FILTER (WHERE twf_e) AS evaluated, count(*) FILTER (WHERE twf_e AND twf_r) AS rule_true,
       count(*) FILTER (WHERE twf_e AND twf_c) AS recorded_true, count(*) FILTER (WHERE twf_e AND twf_r AND twf_c) AS both_true FROM f
UNION ALL
SELECT 'HDF', count(*) FILTER (WHERE hdf_e), count(*) FILTER (WHERE hdf_e AND hdf_r), count(*) FILTER (WHERE hdf_e AND hdf_c),
       count(*) FILTER (WHERE hdf_e AND hdf_r AND hdf_c) FROM f
UNION ALL
SELECT 'PWF', count(*) FILTER (WHERE pwf_e), count(*) FILTER (WHERE pwf_e AND pwf_r), count(*) FILTER (WHERE pwf_e AND pwf_c),
       count(*) FILTER (WHERE pwf_e AND pwf_r AND pwf_c) FROM f
UNION ALL
SELECT 'OSF', count(*) FILTER (WHERE osf_e), count(*) FILTER (WHERE osf_e AND osf_r), count(*) FILTER (WHERE osf_e AND osf_c),
       count(*) FILTER (WHERE osf_e AND osf_r AND osf_c) FROM f
UNION ALL
SELECT 'FAILURE', count(*) FILTER (WHERE fail_e), count(*) FILTER (WHERE fail_e AND fail_r),
       count(*) FILTER (WHERE fail_e AND fail_c), count(*) FILTER (WHERE fail_e AND fail_r AND fail_c) FROM f
