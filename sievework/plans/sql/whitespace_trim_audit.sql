-- Per raw vehicle column: non-NULL values trimming changes, and those losing a non-ASCII code point.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
long AS (SELECT column_name, value FROM vehicle_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (UNIQUE_ID, COLLISION_ID, CRASH_DATE, CRASH_TIME, VEHICLE_ID, STATE_REGISTRATION, VEHICLE_TYPE, VEHICLE_MAKE, VEHICLE_MODEL, VEHICLE_YEAR, TRAVEL_DIRECTION, VEHICLE_OCCUPANTS, DRIVER_SEX, DRIVER_LICENSE_STATUS, DRIVER_LICENSE_JURISDICTION, PRE_CRASH, POINT_OF_IMPACT, VEHICLE_DAMAGE, CONTRIBUTING_FACTOR_1, CONTRIBUTING_FACTOR_2))),
parts AS (
  SELECT column_name, value, trim(value, (SELECT s FROM ws)) AS trimmed,
         regexp_extract(value, '^[' || (SELECT s FROM ws) || ']*') AS lead,
         regexp_extract(value, '[' || (SELECT s FROM ws) || ']*$') AS trail
  FROM long
)
SELECT column_name,
  count(*) FILTER (WHERE value IS NOT NULL AND trimmed <> value) AS changed_lines,
  count(*) FILTER (WHERE value IS NOT NULL AND trimmed <> value AND regexp_matches(lead || trail, '[^\x00-\x7F]')) AS non_ascii_lines
FROM parts GROUP BY column_name
