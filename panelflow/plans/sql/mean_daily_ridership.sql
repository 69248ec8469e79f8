-- Mean daily ridership per station over observed days.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
days AS (
    SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily
    FROM cur GROUP BY 1, 2
)
SELECT station_complex_id, count(*) AS observed_days, CAST(sum(daily) AS BIGINT) AS total_ridership,
       CAST(sum(daily) AS BIGINT) / count(*) AS mean_daily_ridership
FROM days GROUP BY 1
