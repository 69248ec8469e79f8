-- Reporting station ids absent from the station listing.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT station_complex_id, count(*) AS row_count, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS total_ridership
FROM cur WHERE station_complex_id NOT IN (SELECT station_complex_id FROM stations)
GROUP BY 1
