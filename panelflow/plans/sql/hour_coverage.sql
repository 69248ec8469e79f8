-- Present flag per subway station, seen date and hour.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
sub AS (SELECT * FROM cur WHERE transit_mode = 'subway'),
obs AS (
    SELECT DISTINCT station_complex_id, CAST(transit_timestamp AS DATE) AS date,
           CAST(hour(transit_timestamp) AS INTEGER) AS hour FROM sub
),
grid AS (
    SELECT s.station_complex_id, d.date, CAST(h.range AS INTEGER) AS hour
    FROM (SELECT DISTINCT station_complex_id FROM obs) s, (SELECT DISTINCT date FROM obs) d, range(24) h
),
coverage AS (
    SELECT g.station_complex_id, g.date, g.hour, o.station_complex_id IS NOT NULL AS present
    FROM grid g LEFT JOIN obs o USING (station_complex_id, date, hour)
)
SELECT * FROM coverage
