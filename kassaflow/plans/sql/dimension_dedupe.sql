-- Complete, distinct (location_ns, internal_id) pairs of the store sheet.
SELECT DISTINCT location_ns, internal_id FROM store_master
WHERE location_ns IS NOT NULL AND internal_id IS NOT NULL
