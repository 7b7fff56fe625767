-- Collision ids added, removed or restated between the two crashes exports.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
fulls AS (SELECT file_id, row_number() OVER (ORDER BY modified_at DESC, file_name DESC) AS k FROM landing_files
          WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv')),
c AS (SELECT file_id, line_no, trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid, trim(CASE WHEN CRASH_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_DATE END, (SELECT s FROM ws)) AS CRASH_DATE, trim(CASE WHEN CRASH_TIME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_TIME END, (SELECT s FROM ws)) AS CRASH_TIME, trim(CASE WHEN BOROUGH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE BOROUGH END, (SELECT s FROM ws)) AS BOROUGH, trim(CASE WHEN ZIP_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ZIP_CODE END, (SELECT s FROM ws)) AS ZIP_CODE, trim(CASE WHEN LATITUDE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LATITUDE END, (SELECT s FROM ws)) AS LATITUDE, trim(CASE WHEN LONGITUDE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LONGITUDE END, (SELECT s FROM ws)) AS LONGITUDE, trim(CASE WHEN ON_STREET_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ON_STREET_NAME END, (SELECT s FROM ws)) AS ON_STREET_NAME, trim(CASE WHEN CROSS_STREET_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CROSS_STREET_NAME END, (SELECT s FROM ws)) AS CROSS_STREET_NAME, trim(CASE WHEN NUMBER_OF_PERSONS_INJURED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_INJURED END, (SELECT s FROM ws)) AS NUMBER_OF_PERSONS_INJURED, trim(CASE WHEN NUMBER_OF_PERSONS_KILLED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_KILLED END, (SELECT s FROM ws)) AS NUMBER_OF_PERSONS_KILLED, trim(CASE WHEN CONTRIBUTING_FACTOR_VEHICLE_1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CONTRIBUTING_FACTOR_VEHICLE_1 END, (SELECT s FROM ws)) AS CONTRIBUTING_FACTOR_VEHICLE_1, trim(CASE WHEN VEHICLE_TYPE_CODE_1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_TYPE_CODE_1 END, (SELECT s FROM ws)) AS VEHICLE_TYPE_CODE_1 FROM crash_rows),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, cid ORDER BY line_no DESC) AS rk FROM c
                     WHERE cid IS NOT NULL AND cid <> '') WHERE rk = 1),
o AS (SELECT * FROM v WHERE file_id = (SELECT file_id FROM fulls WHERE k = 2)),
n AS (SELECT * FROM v WHERE file_id = (SELECT file_id FROM fulls WHERE k = 1)),
j AS (
  SELECT coalesce(o.cid, n.cid) AS collision_id, o.cid IS NOT NULL AS in_old, n.cid IS NOT NULL AS in_new,
    list_filter([
      CASE WHEN o.CRASH_DATE IS DISTINCT FROM n.CRASH_DATE THEN 'CRASH_DATE' END,
      CASE WHEN o.CRASH_TIME IS DISTINCT FROM n.CRASH_TIME THEN 'CRASH_TIME' END,
      CASE WHEN o.BOROUGH IS DISTINCT FROM n.BOROUGH THEN 'BOROUGH' END,
      CASE WHEN o.ZIP_CODE IS DISTINCT FROM n.ZIP_CODE THEN 'ZIP_CODE' END,
      CASE WHEN o.LATITUDE IS DISTINCT FROM n.LATITUDE THEN 'LATITUDE' END,
      CASE WHEN o.LONGITUDE IS DISTINCT FROM n.LONGITUDE THEN 'LONGITUDE' END,
      CASE WHEN o.ON_STREET_NAME IS DISTINCT FROM n.ON_STREET_NAME THEN 'ON_STREET_NAME' END,
      CASE WHEN o.CROSS_STREET_NAME IS DISTINCT FROM n.CROSS_STREET_NAME THEN 'CROSS_STREET_NAME' END,
      CASE WHEN o.NUMBER_OF_PERSONS_INJURED IS DISTINCT FROM n.NUMBER_OF_PERSONS_INJURED THEN 'NUMBER_OF_PERSONS_INJURED' END,
      CASE WHEN o.NUMBER_OF_PERSONS_KILLED IS DISTINCT FROM n.NUMBER_OF_PERSONS_KILLED THEN 'NUMBER_OF_PERSONS_KILLED' END,
      CASE WHEN o.CONTRIBUTING_FACTOR_VEHICLE_1 IS DISTINCT FROM n.CONTRIBUTING_FACTOR_VEHICLE_1 THEN 'CONTRIBUTING_FACTOR_VEHICLE_1' END,
      CASE WHEN o.VEHICLE_TYPE_CODE_1 IS DISTINCT FROM n.VEHICLE_TYPE_CODE_1 THEN 'VEHICLE_TYPE_CODE_1' END], lambda x: x IS NOT NULL) AS d
  FROM o FULL OUTER JOIN n ON o.cid = n.cid
)
SELECT collision_id, CASE WHEN NOT in_old THEN 'inserted' WHEN NOT in_new THEN 'deleted' ELSE 'updated' END AS change,
       CASE WHEN in_old AND in_new THEN d ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(d) > 0
