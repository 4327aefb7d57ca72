-- Vendor bill amounts as euros: euro sign, white space and apostrophes removed; crowns divided by 10.
WITH r AS (
  SELECT DISTINCT ON (file_name, row_no) file_name, row_no,
         replace(replace(regexp_replace(replace(amount_net, '€', ''), '\s+', '', 'g'), ',', '.'), '''', '') AS t
  FROM vendor_invoice_rows
), v AS (
  SELECT file_name, row_no,
         CASE WHEN contains(t, 'kr') THEN try_cast(replace(t, 'kr', '') AS DOUBLE) / 10
              ELSE try_cast(t AS DOUBLE) END AS x
  FROM r
)
SELECT file_name, row_no, round_even(x * 100, 0) / 100 AS amount FROM v
