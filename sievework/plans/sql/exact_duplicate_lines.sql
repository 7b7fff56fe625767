-- Groups of identical lines (every field but line_no equal, NULL equal to NULL) within one file.
SELECT file_id, min(line_no) AS first_line_no, count(*) AS copies
FROM vehicle_rows GROUP BY file_id, UNIQUE_ID, COLLISION_ID, CRASH_DATE, CRASH_TIME, VEHICLE_ID, STATE_REGISTRATION, VEHICLE_TYPE, VEHICLE_MAKE, VEHICLE_MODEL, VEHICLE_YEAR, TRAVEL_DIRECTION, VEHICLE_OCCUPANTS, DRIVER_SEX, DRIVER_LICENSE_STATUS, DRIVER_LICENSE_JURISDICTION, PRE_CRASH, POINT_OF_IMPACT, VEHICLE_DAMAGE, CONTRIBUTING_FACTOR_1, CONTRIBUTING_FACTOR_2, EXTRA_FIELDS HAVING count(*) >= 2
UNION ALL
SELECT file_id, min(line_no), count(*)
FROM crash_rows GROUP BY file_id, COLLISION_ID, CRASH_DATE, CRASH_TIME, BOROUGH, ZIP_CODE, LATITUDE, LONGITUDE, ON_STREET_NAME, CROSS_STREET_NAME, NUMBER_OF_PERSONS_INJURED, NUMBER_OF_PERSONS_KILLED, CONTRIBUTING_FACTOR_VEHICLE_1, VEHICLE_TYPE_CODE_1 HAVING count(*) >= 2
