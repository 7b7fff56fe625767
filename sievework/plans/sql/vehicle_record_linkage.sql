-- Lines of accepted vehicles files linked through shared unique_ids or vehicle tokens, transitively;
-- each line's entity is the smallest unique_id of its component.
WITH RECURSIVE ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
stats AS (
  SELECT file_id, count(*) FILTER (WHERE EXTRA_FIELDS IS NOT NULL AND EXTRA_FIELDS <> '') AS surplus FROM vehicle_rows GROUP BY file_id
),
accepted AS (
  SELECT f.file_id FROM landing_files f LEFT JOIN stats s USING (file_id)
  WHERE f.dataset = 'vehicles' AND suffix(f.file_name, '.csv') AND NOT starts_with(f.file_name, '_')
    AND NOT starts_with(f.file_name, '.') AND f.header_line IS NOT NULL
    AND len(list_filter(['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'],
                        lambda c: NOT list_contains(string_split(f.header_line, ','), c))) = 0
    AND coalesce(s.surplus, 0) = 0
),
raw AS (
  SELECT r.file_id, r.line_no, trim(CASE WHEN r.UNIQUE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.UNIQUE_ID END, (SELECT s FROM ws)) AS uid, trim(CASE WHEN r.VEHICLE_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.VEHICLE_ID END, (SELECT s FROM ws)) AS token
  FROM vehicle_rows r JOIN accepted USING (file_id)
),
rows AS (SELECT file_id, line_no, CASE WHEN regexp_full_match(uid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?') THEN coalesce(
      CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN try_cast(uid AS BIGINT) END,
      try_cast(trunc(try_cast(uid AS DECIMAL(38, 18))) AS BIGINT), try_cast(trunc(try_cast(uid AS DOUBLE)) AS BIGINT)) END AS unique_id, token FROM raw),
lined AS (SELECT * FROM rows WHERE unique_id IS NOT NULL),
edges AS (
  SELECT DISTINCT a.unique_id AS a, b.unique_id AS b FROM lined a JOIN lined b ON a.token = b.token
  WHERE a.token IS NOT NULL AND a.token <> '' AND a.unique_id <> b.unique_id
),
reach(node, label) AS (
  SELECT DISTINCT unique_id, unique_id FROM lined
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node, min(label) AS entity_id FROM reach GROUP BY node)
SELECT l.file_id, l.line_no, c.entity_id FROM lined l JOIN comp c ON c.node = l.unique_id
