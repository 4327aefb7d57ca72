-- Sale dates from mixed-format text: digits and dots kept, eight digits as yyyyMMdd, else day first.
WITH r AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, regexp_replace(pvm, '[^0-9.]', '', 'g') AS k
  FROM store_sales_raw
)
SELECT source_file, line_no,
       (CASE WHEN regexp_full_match(k, '[0-9]{8}') THEN try_strptime(k, '%Y%m%d')
             ELSE try_strptime(k, '%d.%m.%Y') END)::DATE AS sale_date
FROM r
