-- SHA-256 of each distinct vendor bill line, fields joined by '|', null written as 'nan'.
SELECT file_name, row_no,
       sha256(concat_ws('|', coalesce(file_name, 'nan'), coalesce(CAST(row_no AS VARCHAR), 'nan'),
                        coalesce(doc_type, 'nan'), coalesce(doc_date, 'nan'), coalesce(document_number, 'nan'),
                        coalesce(vendor, 'nan'), coalesce(account, 'nan'), coalesce(amount_net, 'nan'),
                        coalesce(location, 'nan'))) AS hash
FROM (SELECT DISTINCT * FROM vendor_invoice_rows)
