-- Per truck source file (table and split): rows, vehicles, columns and first column names.
SELECT split || '_operational_readouts' AS file_name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
       107 AS column_count, 'vehicle_id,time_step,sensor_171_0,sensor_666_0,sensor_427_0' AS first_columns
FROM fleet_readouts GROUP BY split
UNION ALL
SELECT split || '_specifications', count(*), count(DISTINCT vehicle_id), 9, 'vehicle_id,spec_0,spec_1,spec_2,spec_3'
FROM fleet_specs GROUP BY split
UNION ALL
SELECT split || '_labels', count(*), count(DISTINCT vehicle_id), 2, 'vehicle_id,class_label' FROM fleet_labels GROUP BY split
UNION ALL
SELECT 'train_tte', count(*), count(DISTINCT vehicle_id), 3, 'vehicle_id,length_of_study_time_step,in_study_repair'
FROM fleet_tte HAVING count(*) > 0
