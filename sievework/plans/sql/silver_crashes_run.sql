-- The report rows of one crashes silver run (run date 2026-02-27).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
raw AS (
  SELECT trim(CASE WHEN COLLISION_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLLISION_ID END, (SELECT s FROM ws)) AS cid, trim(CASE WHEN CRASH_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_DATE END, (SELECT s FROM ws)) AS d, trim(CASE WHEN CRASH_TIME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CRASH_TIME END, (SELECT s FROM ws)) AS t FROM crash_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'crashes' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)
),
p AS (SELECT CASE WHEN regexp_full_match(cid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+') THEN try_cast(cid AS BIGINT) END,
      try_cast(trunc(try_cast(cid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(cid AS DOUBLE)) AS BIGINT)) END AS collision_id, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS crash_date,
             regexp_full_match(coalesce(t, ''), '^[0-9]+:[0-9]+(:[0-9]+)?$') AS ok, string_split(t, ':') AS parts FROM raw),
typed AS (
  SELECT collision_id, crash_date,
    CASE WHEN ok THEN parts[1]::INT <= 23 AND parts[2]::INT <= 59 AND (len(parts) = 2 OR parts[3]::INT <= 59) ELSE false END AS time_ok FROM p
),
tagged AS (
  SELECT concat_ws(';', CASE WHEN crash_date IS NULL THEN 'invalid_crash_date' END,
                        CASE WHEN NOT coalesce(time_ok, false) THEN 'invalid_crash_time' END,
                        CASE WHEN collision_id IS NULL THEN 'discard_missing_id' END) AS dq_reasons,
    CASE WHEN collision_id IS NULL THEN 'discard'
         WHEN crash_date IS NULL OR NOT coalesce(time_ok, false) THEN 'quarantine' ELSE 'clean' END AS route
  FROM typed
),
counts AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE route = 'clean') AS c,
         count(*) FILTER (WHERE route = 'quarantine') AS q, count(*) FILTER (WHERE route = 'discard') AS d
  FROM tagged
),
reasons AS (
  SELECT reason, count(*) AS n
  FROM (SELECT unnest(string_split(dq_reasons, ';')) AS reason FROM tagged WHERE route <> 'clean') GROUP BY reason
)
SELECT '2026-02-27' AS run_date, 'total_rows_read' AS metric, r AS value, NULL::VARCHAR AS reason, NULL::BIGINT AS count FROM counts
UNION ALL SELECT '2026-02-27', 'total_clean', c, NULL, NULL FROM counts
UNION ALL SELECT '2026-02-27', 'total_quarantine', q, NULL, NULL FROM counts
UNION ALL SELECT '2026-02-27', 'total_discard', d, NULL, NULL FROM counts
UNION ALL SELECT '2026-02-27', 'dq_reason_count', n, reason, n FROM reasons
