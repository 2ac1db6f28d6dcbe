-- Predictions per option ordered by planned duration within each appointment.
SELECT p.event_id,
       CAST(row_number() OVER (PARTITION BY p.event_id ORDER BY o.total_duration_min, p.option_id) AS INTEGER) AS pos,
       p.prediction_id, p.option_id, o.total_duration_min, p.predicted_min, p.actual_min, p.predicted_crowd,
       p.actual_crowd, p.model_version, p.mae_7day, p.predicted_at
FROM predictions p JOIN route_options o ON o.option_id = p.option_id
