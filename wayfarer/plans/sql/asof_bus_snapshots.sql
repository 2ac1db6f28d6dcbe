-- Last snapshot of the boarding stop and service at or before the appointment start.
WITH t AS (
  SELECT p.prediction_id, p.boarding_stop_code, p.transit_service_no, e.start_time
  FROM predictions p JOIN calendar_events e ON e.event_id = p.event_id
  WHERE p.boarding_stop_code IS NOT NULL AND p.transit_service_no IS NOT NULL
), c AS (
  SELECT t.prediction_id, a.fetched_at, a.next_bus_mins, a.next_bus2_mins, a.load,
         row_number() OVER (PARTITION BY t.prediction_id ORDER BY a.fetched_at DESC) AS rn
  FROM t JOIN bus_arrivals a ON a.bus_stop_code = t.boarding_stop_code AND a.service_no = t.transit_service_no
   AND a.fetched_at <= t.start_time
)
SELECT t.prediction_id, c.fetched_at AS snap_fetched_at, c.next_bus_mins, c.next_bus2_mins, c.load
FROM t LEFT JOIN c ON c.prediction_id = t.prediction_id AND c.rn = 1
