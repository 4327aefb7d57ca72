-- Gross and quantity from Finnish number text, with a flag for text that is not a number.
WITH r AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, myynti_sis_alv AS g, myynti_yks AS q
  FROM store_sales_raw
), v AS (
  SELECT source_file, line_no, g, q,
         try_cast(replace(replace(g, ' ', ''), ',', '.') AS DOUBLE) AS gross,
         try_cast(replace(replace(q, ' ', ''), ',', '.') AS DOUBLE) AS quantity
  FROM r
)
SELECT source_file, line_no, gross, quantity,
       (g IS NOT NULL AND gross IS NULL) OR (q IS NOT NULL AND quantity IS NULL) AS bad
FROM v
