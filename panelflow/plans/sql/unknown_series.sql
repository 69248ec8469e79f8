-- Listed stations without any ridership row.
SELECT station_complex_id, station_complex, borough, transit_mode FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM ridership_hourly r WHERE r.station_complex_id = s.station_complex_id)
