-- Heavy alerts of the thirty minutes before the clock, newest first.
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC, alert_id DESC) AS INTEGER) AS alert_pos,
       alert_id, affected_line, message, fetched_at
FROM train_alerts
WHERE severity = 'HEAVY'
  AND fetched_at > TIMESTAMPTZ '2025-03-30 00:00:00+00' - INTERVAL 30 MINUTE
  AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
