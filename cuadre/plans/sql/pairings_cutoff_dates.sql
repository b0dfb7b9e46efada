-- Distinct cut-off dates of check 101's result.
SELECT DISTINCT cutoff_date FROM stored WHERE cutoff_date IS NOT NULL
