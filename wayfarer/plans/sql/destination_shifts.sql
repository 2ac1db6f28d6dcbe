-- Appointments whose destination moved more than 50 m between the stored and the newly landed version.
WITH n AS (SELECT * FROM {{_calendar_new}}),
j AS (
  SELECT o.event_id, o.dest_lat AS old_lat, o.dest_lng AS old_lng, n.dest_lat AS new_lat, n.dest_lng AS new_lng,
         2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS shift_m
  FROM calendar_events o JOIN n ON n.event_id = o.event_id,
  LATERAL (SELECT pow(sin(radians(n.dest_lat - o.dest_lat) / 2), 2)
                  + cos(radians(o.dest_lat)) * cos(radians(n.dest_lat)) * pow(sin(radians(n.dest_lng - o.dest_lng) / 2), 2) AS a)
  WHERE o.dest_lat IS NOT NULL AND o.dest_lng IS NOT NULL AND n.dest_lat IS NOT NULL AND n.dest_lng IS NOT NULL
)
SELECT * FROM j WHERE shift_m > 50
