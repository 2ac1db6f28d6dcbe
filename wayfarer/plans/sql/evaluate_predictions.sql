-- Seven-day error and crowd accuracy; nothing under seven labelled rows.
WITH lab AS (
  SELECT * FROM predictions
  WHERE predicted_at > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 7 DAY
    AND predicted_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND actual_min IS NOT NULL
), g AS (
  SELECT count(*)::BIGINT AS n_labelled, avg(abs(predicted_min - actual_min)) AS mae,
         count(*) FILTER (WHERE predicted_crowd IS NOT NULL AND actual_crowd IS NOT NULL)::BIGINT AS crowd_n,
         count(*) FILTER (WHERE predicted_crowd IS NOT NULL AND actual_crowd IS NOT NULL AND predicted_crowd = actual_crowd) AS hits
  FROM lab
)
SELECT n_labelled, mae, crowd_n, CASE WHEN crowd_n > 0 THEN hits / crowd_n END AS crowd_accuracy, mae > 10 AS drift
FROM g WHERE n_labelled >= 7
