-- How many crashes of the newest crashes export involve 0, 1, 2, ... distinct typed vehicles.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
c AS (SELECT DISTINCT trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS collision_id FROM crash_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
v AS (SELECT trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS collision_id, trim(CASE WHEN UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNIQUE_ID END, (SELECT s FROM ws)) AS uid FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
t AS (SELECT collision_id, CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id FROM v),
per AS (SELECT collision_id, count(DISTINCT unique_id) AS n FROM t WHERE unique_id IS NOT NULL GROUP BY collision_id)
SELECT coalesce(per.n, 0)::BIGINT AS vehicles, count(*) AS collisions
FROM c LEFT JOIN per USING (collision_id)
WHERE c.collision_id IS NOT NULL AND c.collision_id <> ''
GROUP BY coalesce(per.n, 0)
