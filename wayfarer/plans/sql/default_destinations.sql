-- At 08:00 local on 30 March: a default commute to work for users with no usable next appointment.
WITH g AS (SELECT * FROM {{geocode_addresses}} WHERE lat IS NOT NULL)
SELECT u.user_id, u.user_id || ':DEFAULT_WORK_COMMUTE_20250330' AS event_id, 'Work / School (default)' AS title,
       TIMESTAMPTZ '2025-03-30 01:00:00+00' AS start_time, u.work_address AS location_raw, g.lat AS dest_lat, g.lng AS dest_lng
FROM users u JOIN g ON g.address = u.work_address
WHERE u.user_id NOT IN (SELECT user_id FROM {{next_events}})
