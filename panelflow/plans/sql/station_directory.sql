-- Distinct station id, name, borough and mode combinations of current rows.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT station_complex_id, station_complex, borough, transit_mode, count(*) AS row_count,
       min(transit_timestamp) AS first_seen, max(transit_timestamp) AS last_seen
FROM cur GROUP BY 1, 2, 3, 4
