-- Vehicles whose label rows repeat or disagree.
SELECT vehicle_id, split, count(*) AS label_rows, count(DISTINCT class_label) AS distinct_labels,
       count(DISTINCT class_label) > 1 AS conflicting
FROM fleet_labels GROUP BY vehicle_id, split HAVING count(*) > 1
