-- Type and non-NULL count of every column of the export as stored, with the row count.
-- The column list and types are those of the stored ridership_hourly table.
SELECT CAST(1 AS INTEGER) AS position, 'export_row_id' AS column_name, 'bigint' AS data_type, count(export_row_id) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'transit_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(transit_timestamp) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'transit_mode' AS column_name, 'string' AS data_type, count(transit_mode) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'station_complex_id' AS column_name, 'string' AS data_type, count(station_complex_id) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'station_complex' AS column_name, 'string' AS data_type, count(station_complex) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'borough' AS column_name, 'string' AS data_type, count(borough) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'payment_method' AS column_name, 'string' AS data_type, count(payment_method) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'fare_class_category' AS column_name, 'string' AS data_type, count(fare_class_category) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'ridership' AS column_name, 'bigint' AS data_type, count(ridership) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'transfers' AS column_name, 'bigint' AS data_type, count(transfers) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'latitude' AS column_name, 'float' AS data_type, count(latitude) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'longitude' AS column_name, 'float' AS data_type, count(longitude) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'counties' AS column_name, 'float' AS data_type, count(counties) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'municipal_boundary' AS column_name, 'int' AS data_type, count(municipal_boundary) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'zip_area' AS column_name, 'int' AS data_type, count(zip_area) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'georeference' AS column_name, 'string' AS data_type, count(georeference) AS non_null, count(*) AS total_rows FROM ridership_hourly
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'exported_at' AS column_name, 'timestamp_ntz' AS data_type, count(exported_at) AS non_null, count(*) AS total_rows FROM ridership_hourly
