-- Other options by duration plus the live wait for their first bus, top three, numbered from 2.
WITH modes AS (SELECT option_id, is_walk_only FROM {{route_modes}}),
fl AS (SELECT option_id, mode, service_no FROM {{first_transit_legs}} WHERE rule = 'not_walk'),
svc AS (
  SELECT service_no, next_bus_mins FROM (
    SELECT *, row_number() OVER (PARTITION BY service_no ORDER BY fetched_at DESC, bus_stop_code) AS rn
    FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00') WHERE rn = 1
), ev AS (
  SELECT b.event_id FROM {{best_routes}} b LEFT JOIN modes m ON m.option_id = b.option_id
  WHERE NOT coalesce(m.is_walk_only, false)
), o AS (
  SELECT r.event_id, r.option_id, r.total_duration_min,
         CAST(CASE WHEN fl.mode = 'BUS' AND fl.service_no <> '' THEN coalesce(s.next_bus_mins, 0) ELSE 0 END AS INTEGER) AS first_bus_wait_min
  FROM {{enriched_routes}} r LEFT JOIN fl ON fl.option_id = r.option_id LEFT JOIN svc s ON s.service_no = fl.service_no
  WHERE r.route_rank > 1 AND r.event_id IN (SELECT event_id FROM ev)
), n AS (
  SELECT *, CAST(total_duration_min + first_bus_wait_min AS INTEGER) AS score_min,
         row_number() OVER (PARTITION BY event_id ORDER BY total_duration_min + first_bus_wait_min, total_duration_min, option_id) AS rn
  FROM o
)
SELECT event_id, CAST(rn + 1 AS INTEGER) AS alt_number, option_id, score_min, total_duration_min, first_bus_wait_min
FROM n WHERE rn <= 3
