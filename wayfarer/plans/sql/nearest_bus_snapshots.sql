-- Snapshot nearest the appointment start in whole minutes; ties to the earlier one.
WITH t AS (
  SELECT p.prediction_id, p.boarding_stop_code, p.transit_service_no, e.start_time
  FROM predictions p JOIN calendar_events e ON e.event_id = p.event_id
  WHERE p.boarding_stop_code IS NOT NULL AND p.transit_service_no IS NOT NULL
), c AS (
  SELECT t.prediction_id, a.fetched_at, a.next_bus_mins, a.load,
         CAST(abs(floor(epoch(a.fetched_at) / 60) - floor(epoch(t.start_time) / 60)) AS INTEGER) AS minutes_apart
  FROM t JOIN bus_arrivals a ON a.bus_stop_code = t.boarding_stop_code AND a.service_no = t.transit_service_no
), r AS (
  SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY minutes_apart, fetched_at) AS rn FROM c
)
SELECT t.prediction_id, r.fetched_at AS snap_fetched_at, r.next_bus_mins, r.load, r.minutes_apart
FROM t LEFT JOIN r ON r.prediction_id = t.prediction_id AND r.rn = 1
