-- Per upper-cased vehicle type: matched crashes, those injuring or killing someone, and the rate.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
raw AS (
  SELECT trim(CASE WHEN UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNIQUE_ID END, (SELECT s FROM ws)) AS uid, trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS collision_id, trim(CASE WHEN VEHICLE_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_TYPE END, (SELECT s FROM ws)) AS vehicle_type,
         trim(CASE WHEN VEHICLE_MAKE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_MAKE END, (SELECT s FROM ws)) AS vehicle_make, trim(CASE WHEN VEHICLE_YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_YEAR END, (SELECT s FROM ws)) AS yr
  FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)
),
typed AS (SELECT CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id, collision_id, vehicle_type, vehicle_make, CASE WHEN regexp_full_match(yr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN try_cast(yr AS BIGINT) END,
      try_cast(trunc(try_cast(yr AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(yr AS DOUBLE)) AS BIGINT)) END AS vehicle_year FROM raw),
clean_rows AS (
  SELECT * FROM typed
  WHERE unique_id IS NOT NULL AND collision_id IS NOT NULL AND vehicle_year IS NOT NULL AND vehicle_year BETWEEN 1900 AND 2027
),
crash_lines AS (
  SELECT line_no, trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid, trim(CASE WHEN CRASH_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_DATE END, (SELECT s FROM ws)) AS d, trim(CASE WHEN BOROUGH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE BOROUGH END, (SELECT s FROM ws)) AS borough,
         trim(CASE WHEN NUMBER_OF_PERSONS_INJURED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_INJURED END, (SELECT s FROM ws)) AS inj, trim(CASE WHEN NUMBER_OF_PERSONS_KILLED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_KILLED END, (SELECT s FROM ws)) AS kil
  FROM crash_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)
),
crashes AS (
  SELECT cid AS collision_id, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS crash_date, borough, CASE WHEN regexp_full_match(inj, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(inj, '[+-]?[0-9]+') THEN try_cast(inj AS BIGINT) END,
      try_cast(trunc(try_cast(inj AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(inj AS DOUBLE)) AS BIGINT)) END AS persons_injured, CASE WHEN regexp_full_match(kil, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(kil, '[+-]?[0-9]+') THEN try_cast(kil AS BIGINT) END,
      try_cast(trunc(try_cast(kil AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(kil AS DOUBLE)) AS BIGINT)) END AS persons_killed
  FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY line_no DESC) AS rk FROM crash_lines WHERE cid IS NOT NULL AND cid <> '')
  WHERE rk = 1
),
enriched AS (
  SELECT v.unique_id, v.collision_id, v.vehicle_type, v.vehicle_make, v.vehicle_year, c.crash_date, c.borough
  FROM clean_rows v LEFT JOIN crashes c ON v.collision_id = c.collision_id
),
pairs AS (SELECT DISTINCT upper(v.vehicle_type) AS vehicle_type, v.collision_id FROM clean_rows v),
m AS (SELECT p.vehicle_type, coalesce(c.persons_injured, 0) + coalesce(c.persons_killed, 0) >= 1 AS injury
      FROM pairs p JOIN crashes c ON p.collision_id = c.collision_id)
SELECT vehicle_type, count(*) AS collisions, count(*) FILTER (WHERE injury) AS injury_collisions,
       (count(*) FILTER (WHERE injury)) / count(*) AS injury_rate
FROM m GROUP BY vehicle_type
