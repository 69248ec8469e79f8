-- The five stations whose weekend balance has the widest interquartile range.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
days AS (
    SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date, CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily_ridership
    FROM cur GROUP BY 1, 2
),
shares AS (
    SELECT station_complex_id, date, strftime(date, '%Y-%U') AS week_year, daily_ridership,
           daily_ridership / nullif(sum(daily_ridership) OVER (PARTITION BY station_complex_id, strftime(date, '%Y-%U')), 0) AS share
    FROM days WHERE isodow(date) <= 5
),
share_iqr AS (
    SELECT station_complex_id, quantile_cont(share, 0.25) AS lower, quantile_cont(share, 0.75) AS upper,
           quantile_cont(share, 0.75) - quantile_cont(share, 0.25) AS iqr
    FROM shares GROUP BY 1
),
balance AS (
    SELECT station_complex_id, strftime(date, '%Y-%U') AS week_year,
           CAST(sum(daily_ridership) FILTER (WHERE isodow(date) <= 5) AS BIGINT) AS business,
           CAST(sum(daily_ridership) FILTER (WHERE isodow(date) > 5) AS BIGINT) AS weekend
    FROM days GROUP BY 1, 2
),
rel AS (
    SELECT *, CAST(business - weekend AS DOUBLE) / nullif(business + weekend, 0) AS rel_diff_week FROM balance
),
leisure AS (SELECT station_complex_id, avg(rel_diff_week) AS score FROM rel GROUP BY 1),
swing AS (
    SELECT station_complex_id, quantile_cont(rel_diff_week, 0.75) - quantile_cont(rel_diff_week, 0.25) AS score
    FROM rel GROUP BY 1
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, station_complex_id) AS INTEGER) AS rank,
           station_complex_id, score AS iqr
    FROM swing
)
SELECT t.rank, t.station_complex_id, t.iqr, s.station_complex, s.borough
FROM top t LEFT JOIN stations s USING (station_complex_id) WHERE t.rank <= 5
