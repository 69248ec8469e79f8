-- Known and final ridership of old cells by days since the hour counted.
WITH published AS (
    SELECT DISTINCT export_row_id, station_complex_id, transit_timestamp, fare_class_category, payment_method,
           coalesce(ridership, 0) AS riders, exported_at,
           date_diff('day', transit_timestamp::DATE, exported_at::DATE) AS age
    FROM ridership_hourly
    WHERE date_diff('day', transit_timestamp::DATE, (SELECT max(exported_at)::DATE FROM ridership_hourly)) >= 90
),
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) AS place
    FROM published
),
final AS (SELECT coalesce(sum(riders), 0)::BIGINT AS riders, count(*) AS cells FROM latest WHERE place = 1),
ages AS (SELECT unnest(range(91))::INTEGER AS age_days),
known AS (
    SELECT age_days, riders, place, row_number() OVER (
        PARTITION BY age_days, station_complex_id, transit_timestamp, fare_class_category, payment_method
        ORDER BY exported_at DESC, export_row_id DESC) AS known_place
    FROM ages JOIN latest ON age <= age_days
),
totals AS (
    SELECT age_days, sum(riders) AS riders, count(*) FILTER (place = 1) AS settled
    FROM known WHERE known_place = 1 GROUP BY age_days
)
SELECT age_days, coalesce(t.riders, 0)::BIGINT AS known_ridership, f.riders AS final_ridership,
       coalesce(t.riders, 0) / nullif(f.riders, 0)::DOUBLE AS completeness,
       coalesce(t.settled, 0) / nullif(f.cells, 0)::DOUBLE AS settled_share
FROM ages LEFT JOIN totals t USING (age_days) CROSS JOIN final f
