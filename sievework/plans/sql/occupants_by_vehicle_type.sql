-- Lines, lines with an occupant count, total and average occupants per upper-cased vehicle type.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
v AS (SELECT upper(trim(CASE WHEN VEHICLE_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_TYPE END, (SELECT s FROM ws))) AS vehicle_type, trim(CASE WHEN VEHICLE_OCCUPANTS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_OCCUPANTS END, (SELECT s FROM ws)) AS occ FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
t AS (SELECT vehicle_type, CASE WHEN regexp_full_match(occ, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(occ, '[+-]?[0-9]+') THEN try_cast(occ AS BIGINT) END,
      try_cast(trunc(try_cast(occ AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(occ AS DOUBLE)) AS BIGINT)) END AS occupants FROM v)
SELECT vehicle_type, count(*) AS lines, count(occupants) AS counted_lines, coalesce(sum(occupants), 0)::BIGINT AS total_occupants,
       CASE WHEN count(occupants) > 0 THEN sum(occupants) / count(occupants) END AS avg_occupants
FROM t GROUP BY vehicle_type
