-- Ridership and transfers per station and hour, with the first non-NULL borough by row id.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
)
SELECT station_complex_id, transit_timestamp,
       CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership, CAST(sum(coalesce(transfers, 0)) AS BIGINT) AS transfers,
       arg_min(borough, export_row_id) FILTER (WHERE borough IS NOT NULL) AS borough
FROM cur GROUP BY 1, 2
