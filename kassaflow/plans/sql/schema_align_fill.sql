-- Distinct delivery sheet rows on the delivery table's columns; absent stores and nulls are 0.
SELECT sheet_file, sheet_row,
       coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%d.%m.%Y'))::DATE AS delivery_date,
       coalesce(sm_aaltola, 0.0) AS sm_aaltola, coalesce(sm_koivula, 0.0) AS sm_koivula,
       coalesce(sm_rantala, 0.0) AS sm_rantala, coalesce(p_kallio, 0.0) AS p_kallio,
       coalesce(p_niemi, 0.0) AS p_niemi, coalesce(p_saari, 0.0) AS p_saari,
       coalesce(varutorg, 0.0) AS varutorg, 0.0 AS p_uusi
FROM (SELECT DISTINCT ON (sheet_file, sheet_row) * FROM delivery_sheet)
