-- Station-day totals of current rows.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date,
       CAST(isodow(CAST(transit_timestamp AS DATE)) - 1 AS INTEGER) AS weekday,
       CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily_ridership, count(*) AS row_count
FROM cur GROUP BY 1, 2
