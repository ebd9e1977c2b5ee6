-- Per truck and split: readouts, time-step range, study length and outcome.
WITH o AS (
  SELECT vehicle_id, 'train' AS split, in_study_repair <> 0 AS failed FROM fleet_tte
  UNION ALL
  SELECT vehicle_id, split, class_label <> 0 FROM fleet_labels WHERE split <> 'train'
), v AS (
  SELECT vehicle_id, split, CASE WHEN bool_and(failed) = bool_or(failed) THEN bool_and(failed) END AS has_failed
  FROM o WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, split
), r AS (
  SELECT vehicle_id, split, count(*) AS readout_rows, count(DISTINCT time_step) AS distinct_time_steps,
         min(time_step) AS min_time_step, max(time_step) AS max_time_step
  FROM fleet_readouts GROUP BY vehicle_id, split
)
SELECT r.vehicle_id, r.split, readout_rows, distinct_time_steps, min_time_step, max_time_step,
       CASE WHEN r.split = 'train' THEN t.length_of_study_time_step END AS length_of_study, v.has_failed
FROM r LEFT JOIN fleet_tte t ON t.vehicle_id = r.vehicle_id
LEFT JOIN v ON v.vehicle_id = r.vehicle_id AND v.split = r.split
