-- Rows, quarantined and discarded rows and quarantine rate per upper-cased make.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
latest AS (
  SELECT file_id FROM landing_files
  WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv')
    AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
  ORDER BY modified_at DESC, file_name ASC LIMIT 1
),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT),
      try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id,
    cid AS collision_id,
    CASE WHEN regexp_full_match(yr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN try_cast(yr AS BIGINT) END,
      try_cast(trunc(try_cast(yr AS DECIMAL(38, 18))) AS BIGINT),
      try_cast(trunc(try_cast(yr AS DOUBLE)) AS BIGINT)) END AS vehicle_year,
    vtype AS vehicle_type, make AS vehicle_make
  FROM (
    SELECT
      trim(CASE WHEN UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNIQUE_ID END, (SELECT s FROM ws)) AS uid,
      trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid,
      trim(CASE WHEN VEHICLE_YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_YEAR END, (SELECT s FROM ws)) AS yr,
      trim(CASE WHEN VEHICLE_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_TYPE END, (SELECT s FROM ws)) AS vtype,
      trim(CASE WHEN VEHICLE_MAKE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_MAKE END, (SELECT s FROM ws)) AS make
    FROM vehicle_rows WHERE file_id = (SELECT file_id FROM latest)
  )
),
tagged AS (
  SELECT *,
    CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard'
         WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'quarantine'
         ELSE 'clean' END AS route,
    concat_ws(';',
      CASE WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'invalid_vehicle_year_range' END,
      CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard_missing_id' END) AS dq_reasons
  FROM typed
)
SELECT upper(vehicle_make) AS make, count(*) AS rows,
       count(*) FILTER (WHERE route = 'quarantine') AS quarantined,
       count(*) FILTER (WHERE route = 'discard') AS discarded,
       (count(*) FILTER (WHERE route = 'quarantine')) / count(*) AS quarantine_rate
FROM tagged GROUP BY upper(vehicle_make)
