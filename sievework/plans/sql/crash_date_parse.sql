-- Every raw CRASH_DATE of vehicle and crash lines as a date, in either export format.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
raw AS (
  SELECT file_id, line_no, trim(CRASH_DATE, (SELECT s FROM ws)) AS t FROM vehicle_rows
  UNION ALL SELECT file_id, line_no, trim(CRASH_DATE, (SELECT s FROM ws)) FROM crash_rows
)
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')::DATE
       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END AS crash_date
FROM raw
