-- Quietest and busiest station-day per study period and borough.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
first_period AS (
    SELECT d::DATE AS date, arg_min(period_id, period_id) AS period_id, arg_min(label, period_id) AS label
    FROM study_periods, range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    GROUP BY 1
),
lab AS (
    SELECT c.*, CAST(c.transit_timestamp AS DATE) AS date, p.period_id, p.label
    FROM cur c LEFT JOIN first_period p ON p.date = CAST(c.transit_timestamp AS DATE)
),
kept AS (SELECT * FROM lab WHERE period_id IS NOT NULL),
totals AS (
    SELECT station_complex_id, date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily FROM kept GROUP BY 1, 2
),
places AS (
    SELECT DISTINCT period_id, label, borough, station_complex_id, date FROM kept WHERE borough IS NOT NULL
),
days AS (SELECT p.*, t.daily FROM places p JOIN totals t USING (station_complex_id, date))
SELECT period_id, label, borough,
       min(daily) AS min_daily, arg_min(dayname(date), (daily, date, station_complex_id)) AS min_weekday_name,
       max(daily) AS max_daily, arg_min(dayname(date), (-daily, date, station_complex_id)) AS max_weekday_name
FROM days GROUP BY 1, 2, 3
