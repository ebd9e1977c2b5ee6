-- Machine cycles whose overall failure flag disagrees with the OR of the mode flags.
WITH m AS (
  SELECT udi, machine_failure,
         coalesce(twf = 1, false) OR coalesce(hdf = 1, false) OR coalesce(pwf = 1, false)
           OR coalesce(osf = 1, false) OR coalesce(rnf = 1, false) AS any_mode
  FROM mill_readings
)
SELECT udi, machine_failure, any_mode,
       CASE WHEN machine_failure = 1 AND NOT any_mode THEN 'failure_without_mode' ELSE 'mode_without_failure' END AS kind
FROM m WHERE (machine_failure = 1 AND NOT any_mode) OR (machine_failure = 0 AND any_mode)
