-- Weekly forecasts from the counts known by each Monday, scored against the final counts.
WITH span AS (
    SELECT min(CAST(transit_timestamp AS DATE)) AS first_day, max(CAST(transit_timestamp AS DATE)) AS last_day
    FROM ridership_hourly
),
weeks AS (
    SELECT CAST(d AS DATE) AS week_start
    FROM span, range(date_trunc('week', first_day), last_day + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)
    WHERE CAST(d AS DATE) + 6 <= last_day AND CAST(d AS DATE) - 7 >= first_day
),
known_cells AS (
    SELECT w.week_start, r.* FROM weeks w JOIN ridership_hourly r
      ON CAST(r.transit_timestamp AS DATE) BETWEEN w.week_start - 7 AND w.week_start - 1
     AND CAST(r.exported_at AS DATE) <= w.week_start
    QUALIFY row_number() OVER (
        PARTITION BY w.week_start, station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
actual_cells AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
known AS (
    SELECT week_start, station_complex_id, transit_timestamp + INTERVAL 168 HOUR AS hour, sum(coalesce(ridership, 0)) AS k
    FROM known_cells GROUP BY ALL
),
actual AS (
    SELECT week_start, station_complex_id, transit_timestamp AS hour, sum(coalesce(ridership, 0)) AS a
    FROM weeks JOIN actual_cells ON CAST(transit_timestamp AS DATE) BETWEEN week_start AND week_start + 6
    GROUP BY ALL
),
grid AS (
    SELECT week_start, station_complex_id, i, CAST(week_start AS TIMESTAMP) + i * INTERVAL 1 HOUR AS hour
    FROM (SELECT week_start, station_complex_id FROM known UNION SELECT week_start, station_complex_id FROM actual),
         range(0, 168) t(i)
),
hours AS (
    SELECT week_start, station_complex_id, i, coalesce(k, 0) AS k, coalesce(a, 0) AS a,
           lag(coalesce(k, 0), 24) OVER (PARTITION BY week_start, station_complex_id ORDER BY i) AS day_before
    FROM grid LEFT JOIN known USING (week_start, station_complex_id, hour)
    LEFT JOIN actual USING (week_start, station_complex_id, hour)
)
SELECT week_start, station_complex_id, CAST(sum(k) AS BIGINT) AS forecast, CAST(sum(a) AS BIGINT) AS actual,
       avg(abs(k - a)) AS mae, avg(abs(k - a)) / nullif(avg(abs(k - day_before)), 0) AS mase
FROM hours GROUP BY 1, 2
