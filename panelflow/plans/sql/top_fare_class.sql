-- Most common fare classes per borough by row count, ties kept.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
counts AS (
    SELECT borough, fare_class_category, count(*) AS row_count FROM cur
    WHERE borough IS NOT NULL AND fare_class_category IS NOT NULL GROUP BY 1, 2
)
SELECT borough, fare_class_category, row_count FROM counts
QUALIFY row_count = max(row_count) OVER (PARTITION BY borough)
