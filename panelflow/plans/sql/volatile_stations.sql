-- The five stations whose weekday shares spread widest, with listed name and borough.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
days AS (
    SELECT station_complex_id, CAST(transit_timestamp AS DATE) AS date,
           CAST(sum(coalesce(ridership, 0)) AS BIGINT) AS daily_ridership
    FROM cur GROUP BY 1, 2
),
shares AS (
    SELECT station_complex_id,
           daily_ridership / nullif(sum(daily_ridership) OVER (
               PARTITION BY station_complex_id, strftime(date, '%Y-%U')), 0) AS share
    FROM days WHERE isodow(date) <= 5
),
spread AS (
    SELECT station_complex_id, quantile_cont(share, 0.75) - quantile_cont(share, 0.25) AS iqr
    FROM shares GROUP BY 1
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY iqr DESC NULLS LAST, station_complex_id) AS INTEGER) AS rank,
           station_complex_id, iqr
    FROM spread
)
SELECT t.rank, t.station_complex_id, t.iqr, s.station_complex, s.borough
FROM top t LEFT JOIN stations s USING (station_complex_id)
WHERE t.rank <= 5
ORDER BY t.rank
