-- Missing crowd levels of past trips from the snapshot nearest the start (ties: earlier, then smaller stop).
WITH p AS (
  SELECT p.prediction_id, p.actual_crowd, p.boarding_stop_code, p.transit_service_no, e.start_time
  FROM predictions p LEFT JOIN calendar_events e ON e.event_id = p.event_id
), need AS (
  SELECT * FROM p WHERE actual_crowd IS NULL AND transit_service_no IS NOT NULL
    AND start_time < TIMESTAMPTZ '2025-03-30 00:00:00+00'
), a AS (SELECT * FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'),
c AS (
  SELECT n.prediction_id, a.load,
         row_number() OVER (PARTITION BY n.prediction_id
           ORDER BY abs(floor(epoch(a.fetched_at) / 60) - floor(epoch(n.start_time) / 60)), a.fetched_at, a.bus_stop_code) AS rn
  FROM need n JOIN a ON a.service_no = n.transit_service_no
   AND (n.boarding_stop_code IS NULL OR a.bus_stop_code = n.boarding_stop_code)
)
SELECT p.prediction_id, CASE WHEN c.prediction_id IS NOT NULL THEN c.load ELSE p.actual_crowd END AS actual_crowd,
       c.prediction_id IS NOT NULL AS filled
FROM p LEFT JOIN c ON c.prediction_id = p.prediction_id AND c.rn = 1
