-- Counted and late lines per crash day over the daily vehicles files in arrival order, behind a
-- watermark of the latest crash day of earlier files minus 14 days.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
d AS (
  SELECT f.file_id, f.modified_at, f.file_name, CASE WHEN regexp_full_match(trim(r.CRASH_DATE, (SELECT s FROM ws)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(r.CRASH_DATE, (SELECT s FROM ws)), '%m/%d/%Y')::DATE
         WHEN regexp_full_match(trim(r.CRASH_DATE, (SELECT s FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(r.CRASH_DATE, (SELECT s FROM ws)), '%Y-%m-%d')::DATE END AS crash_date
  FROM vehicle_rows r JOIN landing_files f USING (file_id)
  WHERE f.dataset = 'vehicles' AND f.variant = 'daily'
),
per_file AS (
  SELECT file_id, any_value(modified_at) AS t, any_value(file_name) AS n, max(crash_date) AS max_day FROM d GROUP BY file_id
),
marks AS (
  SELECT file_id, max(max_day) OVER (ORDER BY t, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 14 DAY AS w
  FROM per_file
)
SELECT crash_date, count(*) FILTER (WHERE w IS NULL OR crash_date >= w) AS lines,
       count(*) FILTER (WHERE w IS NOT NULL AND crash_date < w) AS late_lines
FROM d JOIN marks USING (file_id) WHERE crash_date IS NOT NULL GROUP BY crash_date
