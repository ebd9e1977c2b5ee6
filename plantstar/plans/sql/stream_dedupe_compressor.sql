-- One row per export line (row_no); rows sharing a row_no are identical.
SELECT DISTINCT row_no, unit_id, reading_ts, tp2, oil_temperature, motor_current, comp FROM compressor_readings
