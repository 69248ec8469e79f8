-- Distinct reporting stations per borough and overall.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT borough, false AS is_total, count(DISTINCT station_complex_id) AS stations
FROM cur WHERE borough IS NOT NULL GROUP BY 1
UNION ALL
SELECT 'total', true, count(DISTINCT station_complex_id) FROM cur
