-- Every pairing with its status.
SELECT * FROM pairings
