-- Email of the first store-sheet row naming each ledger location.
SELECT location_ns, arg_min({'email': email}, sheet_row).email AS email
FROM store_master WHERE location_ns IS NOT NULL GROUP BY location_ns
