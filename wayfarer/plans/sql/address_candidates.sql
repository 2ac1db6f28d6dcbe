-- Ordered geocoder search terms of every address text.
WITH addr_input AS (
  SELECT home_address AS address FROM users UNION ALL SELECT work_address FROM users
  UNION ALL SELECT location_raw FROM calendar_events
)
SELECT * FROM {{_terms}}
