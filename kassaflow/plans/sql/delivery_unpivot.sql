-- The delivery sheet as one row per sheet row and store code (copies once, null quantities kept).
WITH s AS (
  SELECT DISTINCT ON (sheet_file, sheet_row) * FROM delivery_sheet
), d AS (
  SELECT *, coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%d.%m.%Y'))::DATE AS dd FROM s
)
SELECT sheet_file, sheet_row, dd AS delivery_date, 'sm_aaltola' AS store_code, sm_aaltola AS quantity FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'sm_koivula', sm_koivula FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'sm_rantala', sm_rantala FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'p_kallio', p_kallio FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'p_niemi', p_niemi FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'p_saari', p_saari FROM d
UNION ALL SELECT sheet_file, sheet_row, dd, 'varutorg', varutorg FROM d
