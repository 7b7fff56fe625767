-- Per landing file: lines, distinct lines and header width.
WITH v AS (
  SELECT file_id, count(*) AS lines, count(DISTINCT (UNIQUE_ID, COLLISION_ID, CRASH_DATE, CRASH_TIME, VEHICLE_ID, STATE_REGISTRATION,
    VEHICLE_TYPE, VEHICLE_MAKE, VEHICLE_MODEL, VEHICLE_YEAR, TRAVEL_DIRECTION, VEHICLE_OCCUPANTS, DRIVER_SEX, DRIVER_LICENSE_STATUS,
    DRIVER_LICENSE_JURISDICTION, PRE_CRASH, POINT_OF_IMPACT, VEHICLE_DAMAGE, CONTRIBUTING_FACTOR_1, CONTRIBUTING_FACTOR_2, EXTRA_FIELDS)) AS distinct_lines
  FROM vehicle_rows GROUP BY file_id
),
c AS (
  SELECT file_id, count(*) AS lines, count(DISTINCT (COLLISION_ID, CRASH_DATE, CRASH_TIME, BOROUGH, ZIP_CODE, LATITUDE, LONGITUDE,
    ON_STREET_NAME, CROSS_STREET_NAME, NUMBER_OF_PERSONS_INJURED, NUMBER_OF_PERSONS_KILLED, CONTRIBUTING_FACTOR_VEHICLE_1,
    VEHICLE_TYPE_CODE_1)) AS distinct_lines
  FROM crash_rows GROUP BY file_id
),
n AS (SELECT * FROM v UNION ALL SELECT * FROM c)
SELECT f.file_id, f.dataset, f.variant, f.file_name, f.modified_at, coalesce(n.lines, 0) AS lines,
       coalesce(n.distinct_lines, 0) AS distinct_lines, len(string_split(f.header_line, ','))::INT AS header_columns
FROM landing_files f LEFT JOIN n USING (file_id)
