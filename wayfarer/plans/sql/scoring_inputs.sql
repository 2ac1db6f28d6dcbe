-- Model inputs for every option of every future appointment.
WITH fl AS (SELECT option_id, mode, service_no FROM {{first_transit_legs}} WHERE rule = 'transit'),
flt AS (
  SELECT l.option_id, l.to_name FROM route_legs l JOIN (
    SELECT option_id, leg_id FROM (
      SELECT *, row_number() OVER (PARTITION BY option_id ORDER BY leg_sequence, leg_id) AS rn
      FROM route_legs WHERE mode IN ('BUS', 'MRT', 'LRT')) WHERE rn = 1) f ON f.leg_id = l.leg_id
), svc AS (
  SELECT service_no, next_bus_mins, next_bus2_mins, load, bus_stop_code FROM (
    SELECT *, row_number() OVER (PARTITION BY service_no ORDER BY fetched_at DESC, bus_stop_code) AS rn
    FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00') WHERE rn = 1
), j AS (
  SELECT o.option_id, o.event_id, o.total_duration_min AS base_duration, o.walk_distance_m, o.num_transfers,
         fl.mode AS transit_mode, fl.service_no AS transit_service_no, s.next_bus_mins AS e1, s.next_bus2_mins AS e2,
         s.load AS l, s.bus_stop_code AS board, m.bus_stop_code AS alight,
         coalesce(fl.mode = 'BUS' AND s.service_no IS NOT NULL, false) AS live, w.is_rainy, e.start_time
  FROM route_options o JOIN calendar_events e ON e.event_id = o.event_id
  LEFT JOIN fl ON fl.option_id = o.option_id LEFT JOIN flt ON flt.option_id = o.option_id
  LEFT JOIN svc s ON s.service_no = fl.service_no
  LEFT JOIN {{match_stop_names}} m ON m.to_name = flt.to_name
  LEFT JOIN {{latest_weather_by_event}} w ON w.event_id = o.event_id
  WHERE e.start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00'
)
SELECT option_id, event_id, base_duration, walk_distance_m, num_transfers, transit_mode, transit_service_no,
       CASE WHEN live THEN coalesce(e1, 5) ELSE 5 END::INTEGER AS next_bus_mins,
       CASE WHEN live THEN coalesce(e2, 5) ELSE 5 END::INTEGER AS next_bus2_mins,
       CASE WHEN live THEN l END AS load, CASE WHEN live THEN board END AS boarding_stop_code,
       CASE WHEN live THEN alight END AS alighting_stop_code, coalesce(is_rainy, false) AS is_rainy,
       hour(make_timestamp(epoch_us(start_time) + 28800000000))::INTEGER AS hour_of_day,
       (isodow(make_timestamp(epoch_us(start_time) + 28800000000)) - 1)::INTEGER AS day_of_week
FROM j
