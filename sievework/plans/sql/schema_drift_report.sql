-- Header changes between consecutive files of each landing folder.
WITH h AS (
  SELECT file_id, string_split(header_line, ',') AS names,
         lag(file_id) OVER (PARTITION BY dataset, variant ORDER BY modified_at, file_name) AS previous_file_id,
         lag(string_split(header_line, ',')) OVER (PARTITION BY dataset, variant ORDER BY modified_at, file_name) AS prev
  FROM landing_files WHERE header_line IS NOT NULL
)
SELECT file_id, previous_file_id,
  CASE WHEN prev IS NOT NULL THEN list_filter(names, lambda x: NOT list_contains(prev, x)) END AS added,
  CASE WHEN prev IS NOT NULL THEN list_filter(prev, lambda x: NOT list_contains(names, x)) END AS removed,
  CASE WHEN prev IS NOT NULL THEN list_filter(names, lambda x: list_contains(prev, x)) <> list_filter(prev, lambda x: list_contains(names, x)) END AS reordered
FROM h
