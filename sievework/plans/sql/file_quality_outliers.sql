-- Accepted vehicles files whose quarantine rate is far from the other files of their variant.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
stats AS (
  SELECT file_id, count(*) FILTER (WHERE EXTRA_FIELDS IS NOT NULL AND EXTRA_FIELDS <> '') AS surplus FROM vehicle_rows GROUP BY file_id
),
accepted AS (
  SELECT f.file_id, f.file_name, f.variant, f.modified_at, strftime((f.modified_at AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d') AS day
  FROM landing_files f LEFT JOIN stats s USING (file_id)
  WHERE f.dataset = 'vehicles' AND suffix(f.file_name, '.csv') AND NOT starts_with(f.file_name, '_')
    AND NOT starts_with(f.file_name, '.') AND f.header_line IS NOT NULL
    AND len(list_filter(['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'],
                        lambda c: NOT list_contains(string_split(f.header_line, ','), c))) = 0
    AND coalesce(s.surplus, 0) = 0
),
raw AS (
  SELECT r.file_id, trim(CASE WHEN r.UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.UNIQUE_ID END, (SELECT s FROM ws)) AS uid, trim(CASE WHEN r.COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.COLLISION_ID END, (SELECT s FROM ws)) AS collision_id, trim(CASE WHEN r.VEHICLE_YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.VEHICLE_YEAR END, (SELECT s FROM ws)) AS yr
  FROM vehicle_rows r JOIN accepted a USING (file_id)
),
typed AS (SELECT file_id, CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id, collision_id, CASE WHEN regexp_full_match(yr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN try_cast(yr AS BIGINT) END,
      try_cast(trunc(try_cast(yr AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(yr AS DOUBLE)) AS BIGINT)) END AS vehicle_year FROM raw),
tagged AS (
  SELECT t.file_id, a.variant, a.day, a.modified_at, a.file_name,
    concat_ws(';',
      CASE WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'invalid_vehicle_year_range' END,
      CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard_missing_id' END) AS dq_reasons,
    CASE WHEN unique_id IS NULL OR collision_id IS NULL THEN 'discard'
         WHEN vehicle_year IS NULL OR vehicle_year < 1900 OR vehicle_year > 2027 THEN 'quarantine' ELSE 'clean' END AS route
  FROM typed t JOIN accepted a USING (file_id)
),
r AS (SELECT file_id, any_value(variant) AS variant, (count(*) FILTER (WHERE route = 'quarantine')) / count(*) AS rate FROM tagged GROUP BY file_id),
z AS (
  SELECT a.file_id, a.variant, a.rate,
    (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(b.rate) > 0 THEN (a.rate - avg(b.rate)) / stddev_pop(b.rate) END
     FROM r b WHERE b.variant = a.variant AND b.file_id <> a.file_id) AS z
  FROM r a
)
SELECT file_id, variant, rate, z, coalesce(abs(z) > 3, false) AS outlier FROM z
