-- Autocorrelation of every dense series per study period and station, with its 95% band.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
ph AS (
    SELECT p.period_id, c.station_complex_id, c.transit_timestamp, CAST(sum(coalesce(c.ridership, 0)) AS BIGINT) AS ridership
    FROM cur c JOIN study_periods p ON CAST(c.transit_timestamp AS DATE) BETWEEN p.start_date AND p.end_date
    GROUP BY ALL
),
spans AS (
    SELECT period_id, station_complex_id, min(transit_timestamp) AS lo, max(transit_timestamp) AS hi FROM ph GROUP BY 1, 2
),
spine AS (
    SELECT period_id, station_complex_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS transit_timestamp FROM spans
),
panel AS (
    SELECT s.period_id, s.station_complex_id, s.transit_timestamp, CAST(coalesce(h.ridership, 0) AS DOUBLE) AS y
    FROM spine s LEFT JOIN ph h USING (period_id, station_complex_id, transit_timestamp)
),
stats AS (
    SELECT period_id, station_complex_id, count(*) AS n, avg(y) AS m FROM panel GROUP BY 1, 2
),
dev AS (
    SELECT p.period_id, p.station_complex_id,
           row_number() OVER (PARTITION BY p.period_id, p.station_complex_id ORDER BY p.transit_timestamp) AS i,
           p.y - s.m AS d
    FROM panel p JOIN stats s USING (period_id, station_complex_id)
),
denom AS (SELECT period_id, station_complex_id, sum(d * d) AS ss FROM dev GROUP BY 1, 2),
lags AS (
    SELECT period_id, station_complex_id, n,
           unnest(generate_series(0, CAST(least(ceil(10 * log10(n)), n - 1) AS BIGINT))) AS lag
    FROM stats
),
num AS (
    SELECT l.period_id, l.station_complex_id, l.lag, l.n, sum(a.d * b.d) AS s
    FROM lags l
    JOIN dev a ON a.period_id = l.period_id AND a.station_complex_id = l.station_complex_id
    JOIN dev b ON b.period_id = a.period_id AND b.station_complex_id = a.station_complex_id AND b.i = a.i - l.lag
    GROUP BY 1, 2, 3, 4
),
r AS (
    SELECT n.period_id, n.station_complex_id, n.lag, n.n,
           CASE WHEN dn.ss > 0 THEN n.s / dn.ss END AS acf
    FROM num n JOIN denom dn USING (period_id, station_complex_id)
)
SELECT period_id, station_complex_id, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN acf IS NULL THEN NULL
            WHEN lag = 0 THEN 0.0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN acf * acf ELSE 0 END) OVER (
                     PARTITION BY period_id, station_complex_id ORDER BY lag
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
       END AS band
FROM r
