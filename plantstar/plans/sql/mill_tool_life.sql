-- Tool lives of the milling machine: a new tool starts where tool wear drops below the previous cycle's.
WITH p AS (SELECT row_number() OVER () - 1 AS pos, * FROM mill_readings),
d AS (SELECT udi, min(pos) AS pos, arg_min(tool_wear_min, pos) AS wear, arg_min(machine_failure, pos) AS failure
      FROM p GROUP BY udi),
l AS (SELECT *, lag(wear) OVER (ORDER BY pos) AS prev, lag(pos) OVER (ORDER BY pos) AS prev_pos FROM d),
s AS (SELECT *, max(CASE WHEN prev_pos IS NULL OR wear < prev THEN pos END)
                  OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tool FROM l),
t AS (SELECT tool, arg_min(udi, pos) AS first_udi, arg_max(udi, pos) AS last_udi, count(*) AS cycles,
             max(wear) AS max_wear, count(*) FILTER (WHERE failure = 1) AS failures
      FROM s GROUP BY tool)
SELECT CAST(row_number() OVER (ORDER BY tool) AS BIGINT) AS tool_no, first_udi, last_udi, cycles, max_wear, failures FROM t
