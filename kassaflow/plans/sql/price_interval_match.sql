-- Delivered quantities priced by every covering price range of their store.
WITH s AS (
  SELECT DISTINCT ON (sheet_file, sheet_row) * FROM delivery_sheet
), d AS (
  SELECT *, coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%d.%m.%Y'))::DATE AS dd FROM s
), u AS (
  SELECT sheet_file, sheet_row, dd, 'sm_aaltola' AS store_code, sm_aaltola AS quantity FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'sm_koivula', sm_koivula FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'sm_rantala', sm_rantala FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'p_kallio', p_kallio FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'p_niemi', p_niemi FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'p_saari', p_saari FROM d
  UNION ALL SELECT sheet_file, sheet_row, dd, 'varutorg', varutorg FROM d
), p AS (
  SELECT *, try_strptime(start_date, '%d.%m.%Y')::DATE AS sd, try_strptime(end_date, '%d.%m.%Y')::DATE AS ed
  FROM delivery_prices
)
SELECT u.sheet_file, u.sheet_row, u.store_code, u.dd AS delivery_date, u.quantity, p.price,
       p.price * u.quantity AS amount, p.location_internal_id, p.location_internal_name
FROM u JOIN p ON u.store_code = p.store_code AND u.dd BETWEEN p.sd AND p.ed
