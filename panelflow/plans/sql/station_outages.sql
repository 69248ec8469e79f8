-- Silent days between two reporting days of a station, priced by the same weekdays of the four weeks before.
WITH current_rows AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
daily AS (
    SELECT station_complex_id, transit_timestamp::DATE AS day, sum(coalesce(ridership, 0)) AS riders
    FROM current_rows GROUP BY ALL
),
outages AS (
    SELECT station_complex_id, previous + 1 AS first_day, day - 1 AS last_day, opened
    FROM (SELECT station_complex_id, day, lag(day) OVER (PARTITION BY station_complex_id ORDER BY day) AS previous,
                 min(day) OVER (PARTITION BY station_complex_id) AS opened FROM daily)
    WHERE day - previous > 1
),
base AS (
    SELECT o.station_complex_id, o.first_day, b.day::DATE AS day, d.riders
    FROM outages o, LATERAL (SELECT unnest(generate_series(greatest(o.first_day - 28, o.opened), o.first_day - 1, INTERVAL 1 DAY)) AS day) b
    LEFT JOIN daily d ON d.station_complex_id = o.station_complex_id AND d.day = b.day::DATE
),
silent AS (
    SELECT o.station_complex_id, o.first_day, s.day::DATE AS day,
           (SELECT avg(coalesce(b.riders, 0)) FROM base b
            WHERE b.station_complex_id = o.station_complex_id AND b.first_day = o.first_day AND dayofweek(b.day) = dayofweek(s.day)) AS usual
    FROM outages o, LATERAL (SELECT unnest(generate_series(o.first_day, o.last_day, INTERVAL 1 DAY)) AS day) s
)
SELECT o.station_complex_id, o.first_day, o.last_day, (o.last_day - o.first_day + 1)::INTEGER AS days,
       (SELECT count(b.riders) FROM base b WHERE b.station_complex_id = o.station_complex_id AND b.first_day = o.first_day)::INTEGER AS active_days,
       CASE WHEN count(s.usual) = count(*) THEN sum(s.usual) END AS lost_ridership
FROM outages o JOIN silent s USING (station_complex_id, first_day)
GROUP BY ALL
