-- Crashes of the newest crashes export (one line per collision id, the highest line) by hour of the normalised time.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
c AS (SELECT line_no, trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid, trim(CRASH_TIME, (SELECT s FROM ws)) AS t FROM crash_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY line_no DESC) AS rk FROM c WHERE cid IS NOT NULL AND cid <> '') WHERE rk = 1),
p AS (SELECT regexp_full_match(coalesce(t, ''), '^[0-9]+:[0-9]+(:[0-9]+)?$') AS ok, string_split(t, ':') AS p FROM latest)
SELECT (p[1]::INT) AS hour, count(*) AS crashes FROM p
WHERE ok AND p[1]::INT <= 23 AND p[2]::INT <= 59 AND (len(p) = 2 OR p[3]::INT <= 59)
GROUP BY p[1]::INT
