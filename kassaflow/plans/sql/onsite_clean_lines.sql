-- Parsed and enriched on-site lines: numbers, dates, store / product / customer attributes, amounts.
WITH r AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM store_sales_raw
  WHERE ean IS NOT NULL AND tuotenimi IS NOT NULL AND myyntiyksikko IS NOT NULL AND pvm IS NOT NULL
    AND toimipaikka IS NOT NULL AND myynti_sis_alv IS NOT NULL AND myynti_yks IS NOT NULL
), p AS (
  SELECT *, try_cast(replace(replace(myynti_sis_alv, ' ', ''), ',', '.') AS DOUBLE) AS gross,
         try_cast(replace(replace(myynti_yks, ' ', ''), ',', '.') AS DOUBLE) AS quantity,
         regexp_replace(pvm, '[^0-9.]', '', 'g') AS k
  FROM r
), sm AS (
  SELECT ketjuyksikko, arg_max({'operating_department': operating_department, 'customer_code_name': customer_code_name,
         'location_ns': location_ns, 'po_number': po_number, 'invoice_message': invoice_message,
         'commission': commission}, sheet_row) AS v
  FROM store_master GROUP BY ketjuyksikko
), pm AS (
  SELECT ean, arg_max({'id': internal_id_prod, 'cat': item_category, 'dep': department, 'cls': item_class}, sheet_row) AS v
  FROM product_master WHERE ean IS NOT NULL GROUP BY ean
), cm AS (
  SELECT customer_code_name, max({'t': tax_code_id, 's': split_month}) AS v FROM customer_master GROUP BY customer_code_name
), e AS (
  SELECT p.source_file, p.line_no, p.toimipaikka AS store, p.ean, p.tuotenimi AS product_name,
         p.myyntiyksikko AS sales_unit,
         (CASE WHEN regexp_full_match(k, '[0-9]{8}') THEN try_strptime(k, '%Y%m%d') ELSE try_strptime(k, '%d.%m.%Y') END)::DATE AS sale_date,
         p.gross, p.quantity,
         sm.v.operating_department, sm.v.customer_code_name, sm.v.location_ns, sm.v.po_number, sm.v.invoice_message,
         sm.v.commission, pm.v.id AS sales_item_id, pm.v.cat AS item_category, pm.v.dep AS department, pm.v.cls AS item_class
  FROM p LEFT JOIN sm ON p.toimipaikka = sm.ketjuyksikko
         LEFT JOIN pm ON try_cast(p.ean AS BIGINT) = pm.ean
  WHERE p.gross IS NOT NULL AND p.quantity IS NOT NULL
)
SELECT e.*, cm.v.t AS tax_code_id, cm.v.s AS split_month,
       e.gross / 1.14 * e.commission AS amount,
       CASE WHEN e.quantity = 0 THEN NULL ELSE e.gross / 1.14 * e.commission / e.quantity END AS unit_price
FROM e LEFT JOIN cm ON e.customer_code_name = cm.customer_code_name
