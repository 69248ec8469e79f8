-- Strongest cycle length of every dense series per study period.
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
diffs AS (
    SELECT period_id, station_complex_id, transit_timestamp,
           y - lag(y) OVER (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp) AS dx
    FROM panel
),
x AS (
    SELECT period_id, station_complex_id, dx - avg(dx) OVER (PARTITION BY period_id, station_complex_id) AS v,
           row_number() OVER (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp) - 1 AS t,
           count(*) OVER (PARTITION BY period_id, station_complex_id) AS n
    FROM diffs WHERE dx IS NOT NULL
),
freqs AS (
    SELECT DISTINCT period_id, station_complex_id, n, unnest(generate_series(1, n // 2)) AS j FROM x WHERE n >= 2
),
dft AS (
    SELECT f.period_id, f.station_complex_id, f.n, f.j,
           sum(x.v * cos(2 * pi() * f.j * x.t / f.n)) AS re, sum(x.v * sin(2 * pi() * f.j * x.t / f.n)) AS im
    FROM freqs f JOIN x USING (period_id, station_complex_id)
    WHERE f.n / f.j <= 240
    GROUP BY 1, 2, 3, 4
),
spectrum AS (
    SELECT period_id, station_complex_id, CAST(j AS INTEGER) AS j, n / j AS period_hours,
           (CASE WHEN n % 2 = 0 AND j = n // 2 THEN 1 ELSE 2 END) * (re * re + im * im) / n AS power
    FROM dft
),
series AS (SELECT DISTINCT period_id, station_complex_id FROM panel),
best AS (
    SELECT period_id, station_complex_id, arg_max(period_hours, (power, -j)) AS p, max(power) AS pw, sum(power) AS total
    FROM spectrum GROUP BY 1, 2
)
SELECT s.period_id, s.station_complex_id,
       CASE WHEN b.total > 0 THEN b.p END AS dominant_period_hours,
       CASE WHEN b.total > 0 THEN b.pw END AS power,
       CASE WHEN b.total > 0 THEN b.pw / b.total END AS share
FROM series s LEFT JOIN best b USING (period_id, station_complex_id)
