-- Dense hourly series per study period with carried attributes and means of the latest training hours.
WITH current_rows AS (
    SELECT * FROM ridership_hourly
    QUALIFY row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) = 1
),
hourly AS (
    SELECT p.period_id, p.end_date - p.test_days AS first_test, r.station_complex_id, r.transit_timestamp,
           sum(coalesce(r.ridership, 0))::BIGINT AS ridership, avg(r.transfers) AS mean_transfers,
           arg_min(r.borough, r.export_row_id) FILTER (r.borough IS NOT NULL) AS borough
    FROM current_rows r JOIN study_periods p ON r.transit_timestamp::DATE BETWEEN p.start_date AND p.end_date
    GROUP BY ALL
),
spine AS (
    SELECT period_id, first_test, station_complex_id,
           unnest(generate_series(min(transit_timestamp), max(transit_timestamp), INTERVAL 1 HOUR)) AS transit_timestamp
    FROM hourly GROUP BY period_id, first_test, station_complex_id
),
dense AS (
    SELECT s.*, coalesce(h.ridership, 0) AS ridership, h.mean_transfers, h.borough,
           (s.transit_timestamp::DATE >= s.first_test)::INTEGER AS test_ind
    FROM spine s LEFT JOIN hourly h USING (period_id, station_complex_id, transit_timestamp)
),
training AS (
    SELECT period_id, station_complex_id, transit_timestamp, ridership,
           row_number() OVER (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp) AS place
    FROM dense WHERE test_ind = 0
),
placed AS (
    SELECT d.*, (SELECT count(*) FROM training t WHERE t.period_id = d.period_id AND t.station_complex_id = d.station_complex_id
                 AND t.transit_timestamp < d.transit_timestamp) AS known
    FROM dense d
),
sums AS (
    SELECT period_id, station_complex_id, place,
           avg(ridership) OVER (PARTITION BY period_id, station_complex_id ORDER BY place ROWS 23 PRECEDING) AS day_mean,
           avg(ridership) OVER (PARTITION BY period_id, station_complex_id ORDER BY place ROWS 167 PRECEDING) AS week_mean
    FROM training
)
SELECT p.period_id, p.station_complex_id, p.transit_timestamp, p.ridership, p.test_ind,
       last_value(p.mean_transfers IGNORE NULLS) OVER series AS mean_transfers,
       last_value(p.borough IGNORE NULLS) OVER series AS borough,
       (isodow(p.transit_timestamp) - 1)::INTEGER AS weekday,
       CASE WHEN p.known >= 24 THEN s.day_mean END AS mean_24,
       CASE WHEN p.known >= 168 THEN s.week_mean END AS mean_168
FROM placed p LEFT JOIN sums s ON s.period_id = p.period_id AND s.station_complex_id = p.station_complex_id AND s.place = p.known
WINDOW series AS (PARTITION BY p.period_id, p.station_complex_id ORDER BY p.transit_timestamp ROWS UNBOUNDED PRECEDING)
