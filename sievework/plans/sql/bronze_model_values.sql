-- Distinct raw VEHICLE_MODEL values of the newest vehicles export, null tokens mapped, untrimmed.
SELECT DISTINCT CASE WHEN VEHICLE_MODEL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE VEHICLE_MODEL END AS VEHICLE_MODEL
FROM vehicle_rows WHERE file_id = (SELECT file_id FROM landing_files WHERE dataset = 'vehicles' AND variant = 'full' AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') ORDER BY modified_at DESC, file_name LIMIT 1)
