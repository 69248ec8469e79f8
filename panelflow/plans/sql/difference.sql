-- First differences of each station's dense hourly series.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
hr AS (
    SELECT station_complex_id, transit_timestamp, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership,
           arg_min(borough, export_row_id) FILTER (WHERE borough IS NOT NULL) AS borough
    FROM cur GROUP BY 1, 2
),
spans AS (SELECT station_complex_id, min(transit_timestamp) AS lo, max(transit_timestamp) AS hi FROM hr GROUP BY 1),
spine AS (
    SELECT station_complex_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS transit_timestamp FROM spans
),
dense AS (
    SELECT s.station_complex_id, s.transit_timestamp, coalesce(h.ridership, 0) AS ridership, h.borough,
           h.station_complex_id IS NULL AS filled
    FROM spine s LEFT JOIN hr h USING (station_complex_id, transit_timestamp)
),
d AS (
    SELECT station_complex_id, transit_timestamp,
           ridership - lag(ridership) OVER (PARTITION BY station_complex_id ORDER BY transit_timestamp) AS diff
    FROM dense
)
SELECT * FROM d WHERE diff IS NOT NULL
