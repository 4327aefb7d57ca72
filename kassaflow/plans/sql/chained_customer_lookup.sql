-- Per store name of the reports: invoiced customer (last store-sheet row wins) and its customer fields.
WITH stores AS (
  SELECT DISTINCT toimipaikka AS store FROM store_sales_raw WHERE toimipaikka IS NOT NULL
), sm AS (
  SELECT ketjuyksikko, arg_max({'c': customer_code_name}, sheet_row).c AS customer_code_name
  FROM store_master GROUP BY ketjuyksikko
), cm AS (
  SELECT customer_code_name, max({'t': tax_code_id, 'r': terms, 's': split_month}) AS v
  FROM customer_master GROUP BY customer_code_name
)
SELECT s.store, sm.customer_code_name, cm.v.t AS tax_code_id, cm.v.r AS terms, cm.v.s AS split_month
FROM stores s LEFT JOIN sm ON s.store = sm.ketjuyksikko LEFT JOIN cm ON sm.customer_code_name = cm.customer_code_name
