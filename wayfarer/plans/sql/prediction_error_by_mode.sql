-- Seven-day journey-time error per first transit mode of the predicted option.
WITH lab AS (
  SELECT * FROM predictions
  WHERE predicted_at > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 7 DAY
    AND predicted_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND actual_min IS NOT NULL
), fl AS (SELECT option_id, mode FROM {{first_transit_legs}} WHERE rule = 'transit')
SELECT coalesce(fl.mode, 'NONE') AS transit_mode, count(*)::BIGINT AS rows,
       avg(abs(actual_min - predicted_min)) AS mae, avg(actual_min - predicted_min) AS mean_error
FROM lab LEFT JOIN fl ON fl.option_id = lab.option_id GROUP BY 1
