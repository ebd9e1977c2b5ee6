-- Overlapping or touching incident intervals per unit merged into maximal periods.
WITH i AS (
  SELECT incident_id, upper(trim(unit_id)) AS unit_id,
         CASE WHEN end_ts IS NULL THEN start_ts ELSE least(start_ts, end_ts) END AS s,
         CASE WHEN end_ts IS NULL THEN TIMESTAMP '9999-12-31 23:59:59' ELSE greatest(start_ts, end_ts) END AS e
  FROM unit_incidents
), m AS (
  SELECT *, max(e) OVER (PARTITION BY unit_id ORDER BY s, incident_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM i
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY unit_id ORDER BY s, incident_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM m
)
SELECT unit_id, min(s) AS period_start,
       CASE WHEN max(e) = TIMESTAMP '9999-12-31 23:59:59' THEN NULL ELSE max(e) END AS period_end,
       count(*) AS incidents
FROM g GROUP BY unit_id, period
