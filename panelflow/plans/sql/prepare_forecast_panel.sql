-- Dense series per study period and station, own bounds, flagged into train and test.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
ph AS (
    SELECT p.period_id, p.start_date, p.end_date, p.test_days, c.station_complex_id, c.transit_timestamp,
           CAST(sum(coalesce(c.ridership, 0)) AS BIGINT) AS ridership
    FROM cur c JOIN study_periods p ON CAST(c.transit_timestamp AS DATE) BETWEEN p.start_date AND p.end_date
    GROUP BY ALL
),
spans AS (
    SELECT period_id, end_date, test_days, station_complex_id, min(transit_timestamp) AS lo, max(transit_timestamp) AS hi
    FROM ph GROUP BY 1, 2, 3, 4
),
spine AS (
    SELECT period_id, end_date, test_days, station_complex_id,
           unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS transit_timestamp
    FROM spans
)
SELECT s.period_id, s.station_complex_id, s.transit_timestamp, coalesce(h.ridership, 0) AS ridership,
       CAST(CAST(s.transit_timestamp AS DATE) >= s.end_date - s.test_days AS INTEGER) AS test_ind
FROM spine s LEFT JOIN ph h USING (period_id, station_complex_id, transit_timestamp)
