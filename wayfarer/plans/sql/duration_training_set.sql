-- Labelled journey-time rows with features as of each appointment start.
WITH p AS (
  SELECT p.*, e.start_time, e.nearest_weather_area, o.total_duration_min, o.walk_distance_m, o.num_transfers
  FROM predictions p JOIN calendar_events e ON e.event_id = p.event_id JOIN route_options o ON o.option_id = p.option_id
  WHERE p.actual_min IS NOT NULL AND p.option_id IS NOT NULL
), snap AS (SELECT * FROM {{asof_bus_snapshots}}),
wx AS (
  SELECT p.prediction_id, w.is_rainy,
         row_number() OVER (PARTITION BY p.prediction_id ORDER BY w.fetched_at DESC, w.valid_start DESC) AS rn
  FROM p JOIN weather_forecast w ON w.area = p.nearest_weather_area AND w.fetched_at <= p.start_time
), f AS (
  SELECT p.prediction_id, p.total_duration_min AS b, coalesce(s.next_bus_mins, 5) AS eta,
         coalesce(p.walk_distance_m, 0) AS walk, coalesce(p.num_transfers, 0) AS tr,
         coalesce(wx.is_rainy, false)::INTEGER AS rain,
         hour(make_timestamp(epoch_us(p.start_time) + 28800000000)) AS h,
         isodow(make_timestamp(epoch_us(p.start_time) + 28800000000)) - 1 AS dow,
         CASE s.load WHEN 'SEA' THEN 0 WHEN 'SDA' THEN 1 WHEN 'LSD' THEN 2 ELSE 0 END AS crowd, p.actual_min
  FROM p LEFT JOIN snap s ON s.prediction_id = p.prediction_id
  LEFT JOIN wx ON wx.prediction_id = p.prediction_id AND wx.rn = 1
)
SELECT prediction_id,
       [b, eta, walk, tr, rain, rain * walk / 1000.0, CASE WHEN h IN (7, 8, 17, 18, 19) AND dow < 5 THEN 1 ELSE 0 END,
        CASE WHEN dow >= 5 THEN 1 ELSE 0 END, h, dow, crowd]::DOUBLE[] AS features,
       actual_min::DOUBLE AS label
FROM f
