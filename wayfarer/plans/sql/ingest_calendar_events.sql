-- Appointment table after upserting every landed calendar item.
WITH new AS (SELECT * FROM {{_calendar_new}})
SELECT * FROM calendar_events WHERE event_id NOT IN (SELECT event_id FROM new)
UNION ALL SELECT * FROM new
