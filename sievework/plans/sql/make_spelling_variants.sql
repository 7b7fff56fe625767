-- Make spellings of the newest export grouped by their upper-cased letters-and-digits key.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
v AS (SELECT trim(CASE WHEN VEHICLE_MAKE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_MAKE END, (SELECT s FROM ws)) AS value FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
k AS (SELECT value, regexp_replace(upper(value), '[^\p{L}\p{Nd}]', '', 'g') AS key FROM v WHERE value IS NOT NULL)
SELECT key, list_sort(list(DISTINCT value)) AS variants, count(*) AS lines FROM k WHERE key <> '' GROUP BY key
