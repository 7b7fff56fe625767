-- Make spelling keys linked by edit distance 1 or a prefix of at least five characters, clustered transitively
-- and named by the key of the cluster with most lines (ties to the smallest key). All pairs are compared here.
WITH RECURSIVE ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
v AS (SELECT trim(CASE WHEN VEHICLE_MAKE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_MAKE END, (SELECT s FROM ws)) AS value FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)),
k AS (SELECT regexp_replace(upper(value), '[^\p{L}\p{Nd}]', '', 'g') AS key FROM v WHERE value IS NOT NULL),
keys AS (SELECT key, count(*) AS lines FROM k WHERE key <> '' GROUP BY key),
edges AS (
  SELECT a.key AS a, b.key AS b FROM keys a JOIN keys b ON a.key <> b.key
  WHERE levenshtein(a.key, b.key) <= 1
     OR (length(a.key) >= 5 AND starts_with(b.key, a.key)) OR (length(b.key) >= 5 AND starts_with(a.key, b.key))
),
reach(node, label) AS (
  SELECT key, key FROM keys
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node AS key, min(label) AS component FROM reach GROUP BY node),
heads AS (
  SELECT component, key AS cluster FROM (
    SELECT c.component, c.key, row_number() OVER (PARTITION BY c.component ORDER BY k.lines DESC, c.key) AS rk
    FROM comp c JOIN keys k USING (key)) WHERE rk = 1
)
SELECT c.key, h.cluster, k.lines FROM comp c JOIN heads h USING (component) JOIN keys k USING (key)
