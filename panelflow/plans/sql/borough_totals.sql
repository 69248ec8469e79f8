-- Total ridership per borough, busiest first.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY CAST(sum(coalesce(ridership, 0)) AS BIGINT) DESC, borough) AS INTEGER) AS rank,
       borough, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership
FROM cur WHERE borough IS NOT NULL GROUP BY borough
