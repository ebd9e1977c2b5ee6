-- The first 10 compressor rows in file order.
SELECT * FROM (SELECT row_number() OVER () - 1 AS position, * FROM compressor_readings) WHERE position < 10
