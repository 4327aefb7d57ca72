-- Every day covered by each delivery price range (day-first dates, inclusive).
WITH p AS (
  SELECT *, try_strptime(start_date, '%d.%m.%Y')::DATE AS s, try_strptime(end_date, '%d.%m.%Y')::DATE AS e
  FROM delivery_prices
)
SELECT store_code, (s + CAST(i AS INTEGER))::DATE AS day, price, location_internal_id, location_internal_name
FROM p, range(0, greatest(datediff('day', s, e) + 1, 0)) AS t(i)
WHERE s IS NOT NULL AND e IS NOT NULL
