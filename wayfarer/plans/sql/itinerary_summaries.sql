-- One itinerary line per option.
WITH s AS (
WITH a AS (
  SELECT *, mode IN ('MRT', 'LRT') AS rail,
         coalesce(lag(mode IN ('MRT', 'LRT')) OVER (PARTITION BY option_id ORDER BY leg_sequence, leg_id), false) AS prev_rail
  FROM route_legs
), b AS (
  SELECT *, sum(CASE WHEN rail AND prev_rail THEN 0 ELSE 1 END)
              OVER (PARTITION BY option_id ORDER BY leg_sequence, leg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM a
), g AS (
  SELECT option_id, seg, bool_or(mode = 'MRT') AS m, bool_or(mode = 'LRT') AS l,
         arg_min(mode, leg_sequence) AS first_mode, arg_min(service_no, leg_sequence) AS service_no,
         arg_min(num_stops, leg_sequence) AS first_stops, sum(duration_min)::INTEGER AS duration_min
  FROM b WHERE mode IN ('WALK', 'BUS', 'MRT', 'LRT') GROUP BY option_id, seg
)
SELECT option_id, CAST(row_number() OVER (PARTITION BY option_id ORDER BY seg) AS INTEGER) AS segment_no,
       CASE WHEN m AND l THEN 'MRT+LRT' WHEN m THEN 'MRT' WHEN l THEN 'LRT' ELSE first_mode END AS mode,
       service_no, duration_min,
       CASE WHEN m OR l THEN NULL ELSE first_stops END::INTEGER AS num_stops
FROM g
), t AS (
  SELECT option_id, segment_no,
    CASE mode
      WHEN 'WALK' THEN '🚶 ' || duration_min || 'm'
      WHEN 'BUS' THEN '🚌 ' || coalesce(service_no, '') || ' ' || duration_min || 'm'
                      || CASE WHEN num_stops IS NOT NULL AND num_stops <> 0 THEN '/' || num_stops || 'st' ELSE '' END
      WHEN 'MRT' THEN '🚇 ' || CASE WHEN coalesce(service_no, '') = '' THEN mode ELSE service_no END || ' ' || duration_min || 'm'
      WHEN 'LRT' THEN '🚈 ' || CASE WHEN coalesce(service_no, '') = '' THEN mode ELSE service_no END || ' ' || duration_min || 'm'
      WHEN 'MRT+LRT' THEN '🚇🚈 MRT+LRT ' || duration_min || 'm'
    END AS tok
  FROM s
), j AS (
  SELECT option_id, string_agg(tok, ' → ' ORDER BY segment_no) AS summary FROM t GROUP BY option_id
)
SELECT o.option_id, coalesce(j.summary, '(no legs)') AS summary
FROM route_options o LEFT JOIN j ON j.option_id = o.option_id
