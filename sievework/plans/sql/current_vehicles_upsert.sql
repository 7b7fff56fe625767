-- The current vehicles table by its definition: newest version per unique_id over accepted full and daily
-- files, minus ids an older full export had, the newest full export lacks, and no newer file has.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
stats AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE EXTRA_FIELDS IS NOT NULL AND EXTRA_FIELDS <> '') AS surplus
  FROM vehicle_rows GROUP BY file_id
),
accepted AS (
  SELECT f.file_id, f.file_name, f.variant, f.modified_at, (f.modified_at AT TIME ZONE 'UTC')::DATE AS arrived
  FROM landing_files f LEFT JOIN stats s USING (file_id)
  WHERE f.dataset = 'vehicles' AND suffix(f.file_name, '.csv') AND NOT starts_with(f.file_name, '_')
    AND NOT starts_with(f.file_name, '.') AND f.header_line IS NOT NULL
    AND len(list_filter(['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'],
                        lambda c: NOT list_contains(string_split(f.header_line, ','), c))) = 0
    AND coalesce(s.surplus, 0) = 0
),
raw AS (
  SELECT r.file_id, r.line_no, trim(CASE WHEN r.UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.UNIQUE_ID END, (SELECT s FROM ws)) AS uid, trim(CASE WHEN r.COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.COLLISION_ID END, (SELECT s FROM ws)) AS collision_id,
         trim(CASE WHEN r.VEHICLE_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.VEHICLE_TYPE END, (SELECT s FROM ws)) AS vehicle_type, trim(CASE WHEN r.VEHICLE_MAKE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.VEHICLE_MAKE END, (SELECT s FROM ws)) AS vehicle_make, trim(CASE WHEN r.VEHICLE_YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.VEHICLE_YEAR END, (SELECT s FROM ws)) AS yr
  FROM vehicle_rows r JOIN accepted a USING (file_id)
),
typed AS (
  SELECT file_id, line_no, CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id, collision_id, vehicle_type, vehicle_make, CASE WHEN regexp_full_match(yr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN try_cast(yr AS BIGINT) END,
      try_cast(trunc(try_cast(yr AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(yr AS DOUBLE)) AS BIGINT)) END AS vehicle_year FROM raw
),
tagged AS (
  SELECT t.*, a.variant, a.modified_at, a.file_name, strftime(a.arrived, '%Y-%m-%d') AS file_day,
    concat_ws(';',
      CASE WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'invalid_vehicle_year_range' END,
      CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard_missing_id' END) AS dq_reasons,
    CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard'
         WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'quarantine' ELSE 'clean' END AS route
  FROM typed t JOIN accepted a USING (file_id)
),
ordered AS (
  SELECT t.*, dense_rank() OVER (ORDER BY modified_at, file_name DESC) AS file_rank FROM tagged t
  WHERE variant IN ('full', 'daily') AND unique_id IS NOT NULL AND collision_id IS NOT NULL
),
newest_full AS (SELECT max(file_rank) AS r FROM ordered WHERE variant = 'full'),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY file_rank DESC, line_no DESC) AS rk FROM ordered) WHERE rk = 1
),
presence AS (
  SELECT unique_id,
    bool_or(variant = 'full' AND file_rank < (SELECT r FROM newest_full)) AS in_older_full,
    bool_or(file_rank = (SELECT r FROM newest_full)) AS in_newest_full,
    bool_or(file_rank > (SELECT r FROM newest_full)) AS in_newer
  FROM ordered GROUP BY unique_id
)
SELECT w.unique_id, w.collision_id, w.vehicle_type, w.vehicle_make, w.vehicle_year, w.file_id AS source_file_id
FROM winners w JOIN presence p USING (unique_id)
WHERE NOT (p.in_older_full AND NOT p.in_newest_full AND NOT p.in_newer)
