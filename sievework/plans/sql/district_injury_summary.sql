-- Crashes, persons injured and killed per district and month of the newest crashes export.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
c AS (
  SELECT line_no,
    trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid,
    trim(CASE WHEN CRASH_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_DATE END, (SELECT s FROM ws)) AS d,
    upper(trim(CASE WHEN BOROUGH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE BOROUGH END, (SELECT s FROM ws))) AS borough,
    trim(CASE WHEN NUMBER_OF_PERSONS_INJURED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_INJURED END, (SELECT s FROM ws)) AS inj,
    trim(CASE WHEN NUMBER_OF_PERSONS_KILLED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_PERSONS_KILLED END, (SELECT s FROM ws)) AS kil
  FROM crash_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY line_no DESC) AS rk FROM c WHERE cid IS NOT NULL AND cid <> '') WHERE rk = 1
),
typed AS (
  SELECT borough,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS crash_date,
    CASE WHEN regexp_full_match(inj, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(inj, '[+-]?[0-9]+') THEN try_cast(inj AS BIGINT) END,
      try_cast(trunc(try_cast(inj AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(inj AS DOUBLE)) AS BIGINT)) END AS injured,
    CASE WHEN regexp_full_match(kil, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(kil, '[+-]?[0-9]+') THEN try_cast(kil AS BIGINT) END,
      try_cast(trunc(try_cast(kil AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(kil AS DOUBLE)) AS BIGINT)) END AS killed
  FROM latest
)
SELECT borough, date_trunc('month', crash_date)::DATE AS month, count(*) AS crashes,
       coalesce(sum(injured), 0)::BIGINT AS persons_injured, coalesce(sum(killed), 0)::BIGINT AS persons_killed
FROM typed WHERE crash_date IS NOT NULL GROUP BY borough, date_trunc('month', crash_date)
