-- Per vehicles file: lines, unparsed crash days, lines more than 30 days late, largest lateness.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
v AS (SELECT r.file_id, CASE WHEN regexp_full_match(trim(r.CRASH_DATE, (SELECT s FROM ws)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(r.CRASH_DATE, (SELECT s FROM ws)), '%m/%d/%Y')::DATE
         WHEN regexp_full_match(trim(r.CRASH_DATE, (SELECT s FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(r.CRASH_DATE, (SELECT s FROM ws)), '%Y-%m-%d')::DATE END AS day, (f.modified_at AT TIME ZONE 'UTC')::DATE AS arrived
      FROM vehicle_rows r JOIN landing_files f USING (file_id))
SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE day IS NULL) AS unparsed_lines,
       count(*) FILTER (WHERE arrived - day > 30) AS late_lines, max(arrived - day)::INT AS max_lateness_days
FROM v GROUP BY file_id
