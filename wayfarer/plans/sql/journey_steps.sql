-- Directions with display names for lines and services.
SELECT leg_id, option_id, leg_sequence, mode,
  CASE WHEN mode = 'MRT' THEN coalesce(
         CASE service_no
           WHEN 'EW' THEN 'East West Line' WHEN 'NS' THEN 'North South Line' WHEN 'NE' THEN 'Northeast Line'
           WHEN 'CC' THEN 'Circle Line' WHEN 'DT' THEN 'Downtown Line' WHEN 'TE' THEN 'Thomson-East Coast Line'
           WHEN 'CR' THEN 'Cross Island Line' WHEN 'JR' THEN 'Jurong Region Line' WHEN 'BP' THEN 'Bukit Panjang LRT'
           WHEN 'SE' THEN 'Sengkang LRT' WHEN 'PE' THEN 'Punggol LRT' END,
         CASE WHEN service_no <> '' THEN service_no END, 'MRT')
       ELSE CASE WHEN service_no <> '' THEN service_no ELSE mode END END AS display_name,
  from_name, to_name, duration_min, num_stops
FROM route_legs
