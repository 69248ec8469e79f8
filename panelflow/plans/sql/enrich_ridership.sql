-- Current rows with calendar parts, daily totals and quartile groups.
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
fare_days AS (
    SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date, fare_class_category,
           CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily_fare
    FROM cur GROUP BY 1, 2, 3
)
SELECT c.export_row_id, c.station_complex_id, c.transit_timestamp, c.fare_class_category, c.ridership,
       CAST(year(c.transit_timestamp) AS INTEGER) AS year, CAST(month(c.transit_timestamp) AS INTEGER) AS month,
       CAST(day(c.transit_timestamp) AS INTEGER) AS day, CAST(c.transit_timestamp AS DATE) AS date,
       dayname(c.transit_timestamp) AS weekday_name, CAST(isodow(c.transit_timestamp) - 1 AS INTEGER) AS weekday,
       d.daily AS daily_ridership, f.daily_fare AS daily_ridership_fare_class,
       g.mean_daily_ridership, CAST(g.quant_index AS INTEGER) AS quant_index,
       ['(0, 25]', '(25, 50]', '(50, 75]', '(75, 100]'][g.quant_index] AS quant_label,
       [g.e0, g.e1, g.e2, g.e3, g.e4][g.quant_index] AS quant_lo, [g.e0, g.e1, g.e2, g.e3, g.e4][g.quant_index + 1] AS quant_hi
FROM cur c
JOIN days d ON d.station_complex_id = c.station_complex_id AND d.date = CAST(c.transit_timestamp AS DATE)
JOIN fare_days f ON f.station_complex_id = c.station_complex_id AND f.date = CAST(c.transit_timestamp AS DATE)
     AND f.fare_class_category IS NOT DISTINCT FROM c.fare_class_category
JOIN groups g ON g.station_complex_id = c.station_complex_id
