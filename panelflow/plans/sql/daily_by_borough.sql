-- Daily ridership per study period and borough, with all-borough totals.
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
kept AS (SELECT * FROM lab WHERE period_id IS NOT NULL AND borough IS NOT NULL)
SELECT period_id, label, borough, date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership FROM kept GROUP BY 1, 2, 3, 4
UNION ALL
SELECT period_id, label, 'total', date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) FROM kept GROUP BY 1, 2, 4
