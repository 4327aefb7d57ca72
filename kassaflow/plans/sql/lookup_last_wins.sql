-- Current store-sheet attributes per store name: the row with the highest sheet_row wins, nulls included.
SELECT ketjuyksikko,
       v.operating_department, v.customer_code_name, v.location_ns, v.commission, v.internal_id, v.delivery_name
FROM (
  SELECT ketjuyksikko,
         arg_max({'operating_department': operating_department, 'customer_code_name': customer_code_name,
                  'location_ns': location_ns, 'commission': commission, 'internal_id': internal_id,
                  'delivery_name': delivery_name}, sheet_row) AS v
  FROM store_master GROUP BY ketjuyksikko
)
