-- Check 101's stored rows of cut-off date 2024-06-30.
SELECT * FROM stored WHERE cutoff_date = DATE '2024-06-30' AND check_id = 101
