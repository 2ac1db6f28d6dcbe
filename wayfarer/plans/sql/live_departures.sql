-- Next two departures of the first non-walk leg of each recommended route.
WITH fl AS (
  SELECT * FROM {{first_transit_legs}} WHERE rule = 'not_walk'
), svc AS (
  SELECT service_no, next_bus_mins, next_bus2_mins, load FROM (
    SELECT *, row_number() OVER (PARTITION BY service_no ORDER BY fetched_at DESC, bus_stop_code) AS rn
    FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00') WHERE rn = 1
), j AS (
  SELECT b.event_id, fl.mode, fl.service_no,
    CASE WHEN fl.mode = 'BUS' THEN s.next_bus_mins WHEN fl.mode = 'MRT' THEN 4 WHEN fl.mode = 'LRT' THEN 7 END AS next_mins,
    CASE WHEN fl.mode = 'BUS' THEN s.next_bus2_mins WHEN fl.mode = 'MRT' THEN 8 WHEN fl.mode = 'LRT' THEN 14 END AS next2_mins,
    CASE WHEN fl.mode = 'BUS' THEN s.load END AS load,
    CASE WHEN fl.mode = 'BUS' THEN s.service_no IS NOT NULL ELSE fl.mode IN ('MRT', 'LRT') END AS has_live
  FROM {{best_routes}} b JOIN fl ON fl.option_id = b.option_id
  LEFT JOIN svc s ON s.service_no = fl.service_no
)
SELECT event_id, mode, service_no, next_mins::INTEGER AS next_mins, next2_mins::INTEGER AS next2_mins, load, has_live,
  CASE WHEN next_mins IS NOT NULL THEN strftime(TIMESTAMP '2025-03-30 08:00:00' + next_mins * INTERVAL 1 MINUTE, '%H:%M') END AS next_time,
  CASE WHEN next2_mins IS NOT NULL THEN strftime(TIMESTAMP '2025-03-30 08:00:00' + next2_mins * INTERVAL 1 MINUTE, '%H:%M') END AS next2_time
FROM j
