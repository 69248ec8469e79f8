-- The 168 hours after each period, forecast by repeating its last day.
WITH cur AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
ph AS (
    SELECT p.period_id, p.start_date, p.end_date, p.test_days, c.station_complex_id, c.transit_timestamp,
           CAST(sum(coalesce(c.ridership, 0)) AS BIGINT) AS ridership
    FROM cur c JOIN study_periods p ON CAST(c.transit_timestamp AS DATE) BETWEEN p.start_date AND p.end_date
    GROUP BY ALL
),
members AS (SELECT DISTINCT period_id, end_date, station_complex_id FROM ph),
last_day AS (
    SELECT m.period_id, m.station_complex_id, m.end_date, h.hh, coalesce(p.ridership, 0) AS y
    FROM members m CROSS JOIN (SELECT range AS hh FROM range(24)) h
    LEFT JOIN ph p ON p.period_id = m.period_id AND p.station_complex_id = m.station_complex_id
         AND p.transit_timestamp = CAST(m.end_date AS TIMESTAMP) + h.hh * INTERVAL 1 HOUR
)
SELECT period_id, station_complex_id,
       CAST(end_date AS TIMESTAMP) + INTERVAL 1 DAY + (d.range * 24 + hh) * INTERVAL 1 HOUR AS transit_timestamp,
       CAST(d.range * 24 + hh + 1 AS INTEGER) AS step, y AS prediction
FROM last_day CROSS JOIN range(7) d
