-- Day-weighted quartile edges of mean daily station ridership.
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
)
SELECT * FROM (VALUES (0.0, (SELECT e0 FROM edges)), (0.25, (SELECT e1 FROM edges)),
    (0.5, (SELECT e2 FROM edges)), (0.75, (SELECT e3 FROM edges)), (1.0, (SELECT e4 FROM edges))) t(q, edge)
