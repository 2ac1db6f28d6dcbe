-- One recommendation per user's next appointment.
WITH w AS (
  SELECT option_id, arg_min(warning, leg_sequence) AS weather_warning FROM {{rain_walk_warnings}} GROUP BY option_id
), d AS (
  SELECT option_id, message AS disruption_warning FROM {{route_disruptions}} WHERE alert_pos = 1
)
SELECT b.event_id, coalesce(m.mode_label, 'Walk') AS recommended_mode, b.total_duration_min, b.leave_by,
       b.estimated_arrival, w.weather_warning, d.disruption_warning, b.reason,
       TIMESTAMPTZ '2025-03-30 00:00:00+00' AS created_at
FROM {{best_routes}} b LEFT JOIN {{route_modes}} m ON m.option_id = b.option_id
LEFT JOIN w ON w.option_id = b.option_id LEFT JOIN d ON d.option_id = b.option_id
