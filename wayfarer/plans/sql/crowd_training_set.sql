-- Labelled crowd rows with their crowd features.
WITH p AS (
  SELECT p.*, e.start_time, e.nearest_weather_area, o.total_duration_min, o.walk_distance_m, o.num_transfers
  FROM predictions p JOIN calendar_events e ON e.event_id = p.event_id LEFT JOIN route_options o ON o.option_id = p.option_id
  WHERE p.actual_crowd IS NOT NULL
), t AS (
  SELECT p.prediction_id, e.start_time, p.boarding_stop_code, p.transit_service_no
  FROM predictions p JOIN calendar_events e ON e.event_id = p.event_id
  WHERE p.boarding_stop_code IS NOT NULL AND p.transit_service_no IS NOT NULL
), c AS (
  SELECT t.prediction_id, a.next_bus_mins, a.next_bus2_mins,
         row_number() OVER (PARTITION BY t.prediction_id ORDER BY a.fetched_at DESC) AS rn
  FROM t JOIN bus_arrivals a ON a.bus_stop_code = t.boarding_stop_code AND a.service_no = t.transit_service_no
   AND a.fetched_at <= t.start_time
), wx AS (
  SELECT p.prediction_id, w.is_rainy,
         row_number() OVER (PARTITION BY p.prediction_id ORDER BY w.fetched_at DESC, w.valid_start DESC) AS rn
  FROM p JOIN weather_forecast w ON w.area = p.nearest_weather_area AND w.fetched_at <= p.start_time
), f AS (
  SELECT p.prediction_id,
         hour(make_timestamp(epoch_us(CASE WHEN p.total_duration_min IS NOT NULL
              THEN p.start_time - (p.total_duration_min + 10) * INTERVAL 1 MINUTE ELSE p.start_time END) + 28800000000)) AS lh,
         isodow(make_timestamp(epoch_us(p.start_time) + 28800000000)) - 1 AS dow,
         coalesce(wx.is_rainy, false)::INTEGER AS rain, coalesce(c.next_bus_mins, 5) AS e1, coalesce(c.next_bus2_mins, 5) AS e2,
         coalesce(p.walk_distance_m, 0) AS walk, coalesce(p.num_transfers, 0) AS tr, coalesce(p.total_duration_min, 30) AS b,
         CASE p.actual_crowd WHEN 'SEA' THEN 0 WHEN 'SDA' THEN 1 WHEN 'LSD' THEN 2 ELSE 0 END AS label
  FROM p LEFT JOIN c ON c.prediction_id = p.prediction_id AND c.rn = 1
  LEFT JOIN wx ON wx.prediction_id = p.prediction_id AND wx.rn = 1
)
SELECT prediction_id,
       [lh, dow, rain, CASE WHEN lh IN (7, 8, 17, 18, 19) AND dow < 5 THEN 1 ELSE 0 END, e1, e2, greatest(0, e2 - e1),
        walk, tr, b]::DOUBLE[] AS features,
       label::DOUBLE AS label
FROM f
