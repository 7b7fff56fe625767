-- Every raw CRASH_TIME of vehicle and crash lines validated and zero-padded.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
raw AS (
  SELECT file_id, line_no, trim(CRASH_TIME, (SELECT s FROM ws)) AS t FROM vehicle_rows
  UNION ALL SELECT file_id, line_no, trim(CRASH_TIME, (SELECT s FROM ws)) FROM crash_rows
),
parts AS (
  SELECT file_id, line_no, regexp_full_match(coalesce(t, ''), '^[0-9]+:[0-9]+(:[0-9]+)?$') AS ok, string_split(t, ':') AS p FROM raw
)
SELECT file_id, line_no,
  CASE WHEN ok AND p[1]::INT <= 23 AND p[2]::INT <= 59 AND (len(p) = 2 OR p[3]::INT <= 59) THEN
    lpad((p[1]::INT)::VARCHAR, 2, '0') || ':' || lpad((p[2]::INT)::VARCHAR, 2, '0')
    || CASE WHEN len(p) = 3 THEN ':' || lpad((p[3]::INT)::VARCHAR, 2, '0') ELSE '' END
  END AS crash_time
FROM parts
