-- Truth and seasonal-naive predictions from 14 days before the first test date.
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
members AS (SELECT DISTINCT period_id, start_date, end_date, test_days, station_complex_id FROM ph),
wp AS (
    SELECT m.*, unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) + INTERVAL 23 HOUR,
                                       INTERVAL 1 HOUR)) AS transit_timestamp
    FROM members m
),
panel AS (
    SELECT w.*, coalesce(h.ridership, 0) AS ridership,
           CAST(CAST(w.transit_timestamp AS DATE) >= w.end_date - w.test_days AS INTEGER) AS test_ind
    FROM wp w LEFT JOIN ph h USING (period_id, start_date, end_date, test_days, station_complex_id, transit_timestamp)
),
fc AS (
    SELECT t.period_id, t.station_complex_id, t.transit_timestamp,
           CAST(row_number() OVER (PARTITION BY t.period_id, t.station_complex_id ORDER BY t.transit_timestamp) AS INTEGER) AS step,
           t.ridership AS actual, s.ridership AS prediction
    FROM panel t LEFT JOIN panel s
      ON s.period_id = t.period_id AND s.station_complex_id = t.station_complex_id AND s.test_ind = 0
     AND s.transit_timestamp = CAST(t.end_date - t.test_days - 1 AS TIMESTAMP) + hour(t.transit_timestamp) * INTERVAL 1 HOUR
    WHERE t.test_ind = 1
),
scaled AS (
    SELECT period_id, station_complex_id,
           abs(ridership - lag(ridership, 24) OVER (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp)) AS d
    FROM panel WHERE test_ind = 0
),
scale AS (SELECT period_id, station_complex_id, avg(d) AS scale FROM scaled GROUP BY 1, 2),
counts AS (
    SELECT period_id, station_complex_id, CAST(CAST(sum(1 - test_ind) AS BIGINT) AS INTEGER) AS train_hours,
           CAST(CAST(sum(test_ind) AS BIGINT) AS INTEGER) AS test_hours
    FROM panel GROUP BY 1, 2
),
err AS (
    SELECT period_id, station_complex_id, avg(abs(actual - prediction)) AS mae,
           count(*) FILTER (WHERE prediction IS NULL) AS missing
    FROM fc GROUP BY 1, 2
),
backtest AS (
    SELECT c.period_id, c.station_complex_id, c.train_hours, c.test_hours,
           CASE WHEN e.missing = 0 AND s.scale > 0 THEN e.mae / s.scale END AS mase
    FROM counts c LEFT JOIN scale s USING (period_id, station_complex_id)
    LEFT JOIN err e USING (period_id, station_complex_id)
),
fitted AS (
    SELECT p.*, lag(p.ridership, 24) OVER (PARTITION BY p.period_id, p.station_complex_id ORDER BY p.transit_timestamp) AS fit
    FROM panel p
),
j AS (
    SELECT f.*, CASE WHEN f.test_ind = 1 THEN fc.prediction ELSE f.fit END AS pred
    FROM fitted f LEFT JOIN fc USING (period_id, station_complex_id, transit_timestamp)
    WHERE f.transit_timestamp >= CAST(greatest(f.end_date - f.test_days, f.start_date) - 14 AS TIMESTAMP)
)
SELECT period_id, station_complex_id, transit_timestamp, 'ground_truth' AS data_type,
       CASE WHEN test_ind = 1 THEN 'test' ELSE 'train' END AS error_type, ridership
FROM j
UNION ALL
SELECT period_id, station_complex_id, transit_timestamp, 'prediction',
       CASE WHEN test_ind = 1 THEN 'test' ELSE 'train' END, pred
FROM j
