-- Every non-plain VEHICLE_YEAR text of the newest export (NULL included) with its coerced value and line count.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
v AS (SELECT trim(CASE WHEN VEHICLE_YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_YEAR END, (SELECT s FROM ws)) AS raw_text FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1))
SELECT raw_text, CASE WHEN regexp_full_match(raw_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(raw_text, '[+-]?[0-9]+') THEN try_cast(raw_text AS BIGINT) END,
      try_cast(trunc(try_cast(raw_text AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(raw_text AS DOUBLE)) AS BIGINT)) END AS value, count(*) AS lines
FROM v WHERE raw_text IS NULL OR NOT regexp_full_match(raw_text, '[0-9]+') GROUP BY raw_text
