-- Each current row with the smallest-id study period containing its date.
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
)
SELECT export_row_id, station_complex_id, transit_timestamp, date, period_id, label FROM lab
