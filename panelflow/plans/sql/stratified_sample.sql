-- Two stations per quartile group, ordered by the MD5 digest of '42:' and the id.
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
    SELECT quantile_cont(m, 0.25) e1, quantile_cont(m, 0.5) e2, quantile_cont(m, 0.75) e3 FROM weighted
),
groups AS (
    SELECT station_complex_id,
           CAST(CASE WHEN m <= e1 THEN 1 WHEN m <= e2 THEN 2 WHEN m <= e3 THEN 3 ELSE 4 END AS INTEGER) AS quant_index
    FROM means, edges
),
picks AS (
    SELECT quant_index, CAST(row_number() OVER (PARTITION BY quant_index
               ORDER BY md5('42:' || station_complex_id), station_complex_id) AS INTEGER) AS pick,
           station_complex_id
    FROM groups
)
SELECT * FROM picks WHERE pick <= 2
