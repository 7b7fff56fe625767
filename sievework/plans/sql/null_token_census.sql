-- Per raw vehicle column and missing-value token (NULL included), how many lines carry it.
WITH long AS (
  SELECT column_name, value FROM vehicle_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (UNIQUE_ID, COLLISION_ID, CRASH_DATE, CRASH_TIME, VEHICLE_ID, STATE_REGISTRATION, VEHICLE_TYPE, VEHICLE_MAKE, VEHICLE_MODEL, VEHICLE_YEAR, TRAVEL_DIRECTION, VEHICLE_OCCUPANTS, DRIVER_SEX, DRIVER_LICENSE_STATUS, DRIVER_LICENSE_JURISDICTION, PRE_CRASH, POINT_OF_IMPACT, VEHICLE_DAMAGE, CONTRIBUTING_FACTOR_1, CONTRIBUTING_FACTOR_2))
)
SELECT column_name, value AS token, count(*) AS lines FROM long
WHERE value IS NULL OR value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY column_name, value
