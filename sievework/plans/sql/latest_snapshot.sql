-- Per landing folder, the newest CSV export by modification time, ties to the first name.
SELECT dataset, variant, file_id, file_name, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, variant ORDER BY modified_at DESC, file_name ASC) AS rk
  FROM landing_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
) WHERE rk = 1
