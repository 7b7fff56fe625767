-- Every vehicles landing file checked against the read rules and the five-column contract.
WITH stats AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE EXTRA_FIELDS IS NOT NULL AND EXTRA_FIELDS <> '') AS surplus_lines
  FROM vehicle_rows GROUP BY file_id
),
checked AS (
  SELECT f.file_id, f.file_name,
    suffix(f.file_name, '.csv') AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.') AS is_csv,
    CASE WHEN f.header_line IS NOT NULL THEN list_filter(
      ['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'],
      lambda c: NOT list_contains(string_split(f.header_line, ','), c)) END AS missing_columns,
    coalesce(s.surplus_lines, 0) AS surplus_lines, coalesce(s.lines, 0) AS lines
  FROM landing_files f LEFT JOIN stats s USING (file_id)
  WHERE f.dataset = 'vehicles'
)
SELECT *, is_csv AND coalesce(len(missing_columns) = 0, false) AND surplus_lines = 0 AS accepted FROM checked
