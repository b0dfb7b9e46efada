-- The whole fact table.
SELECT * FROM facts
