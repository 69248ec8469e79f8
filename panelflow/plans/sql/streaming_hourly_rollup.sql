-- Station-hour totals over the current cells once every batch has streamed in.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT station_complex_id, transit_timestamp, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership,
       count(*) AS cells
FROM cur GROUP BY 1, 2
