-- Rendered pairings with the target's entity code copied into the source's on extra rows.
SELECT * REPLACE (CASE WHEN status = 'extra' THEN value_2_tgt ELSE value_2 END AS value_2)
FROM rendered
