-- The curated table after all batches: the latest publication of every cell.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT export_row_id, transit_timestamp, transit_mode, station_complex_id, station_complex, borough, payment_method,
       fare_class_category, ridership, transfers, latitude, longitude, counties, municipal_boundary, zip_area,
       georeference, exported_at
FROM cur
