-- Daily ridership per study period and quartile group.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
days AS (
    SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily
    FROM cur GROUP BY 1, 2
),
means AS (
    SELECT station_complex_id, count(*) AS observed_days, CAST(sum(daily) AS BIGINT) / count(*) AS m FROM days GROUP BY 1
),
weighted AS (SELECT m FROM means, range(observed_days)),
edges AS (
    SELECT quantile_cont(m, 0.0) e0, quantile_cont(m, 0.25) e1, quantile_cont(m, 0.5) e2,
           quantile_cont(m, 0.75) e3, quantile_cont(m, 1.0) e4 FROM weighted
),
groups AS (
    SELECT station_complex_id, m AS mean_daily_ridership,
           CASE WHEN m <= e1 THEN 1 WHEN m <= e2 THEN 2 WHEN m <= e3 THEN 3 ELSE 4 END AS quant_index,
           e0, e1, e2, e3, e4
    FROM means, edges
),
first_period AS (
    SELECT d::DATE AS date, arg_min(period_id, period_id) AS period_id, arg_min(label, period_id) AS label
    FROM study_periods, range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    GROUP BY 1
),
kept AS (
    SELECT c.*, CAST(c.transit_timestamp AS DATE) AS date, p.period_id, p.label,
           CAST(isodow(c.transit_timestamp) - 1 AS INTEGER) AS weekday, dayname(c.transit_timestamp) AS weekday_name,
           CAST(hour(c.transit_timestamp) AS INTEGER) AS hour, CAST(g.quant_index AS INTEGER) AS quant_index,
           ['(0, 25]', '(25, 50]', '(50, 75]', '(75, 100]'][g.quant_index] AS quant_label
    FROM cur c JOIN first_period p ON p.date = CAST(c.transit_timestamp AS DATE)
    JOIN groups g USING (station_complex_id)
)
SELECT period_id, label, quant_index, quant_label, date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS ridership
FROM kept GROUP BY 1, 2, 3, 4, 5
