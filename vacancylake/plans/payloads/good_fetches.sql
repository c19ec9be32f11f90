-- Each accepted fetch with its ten facts.
SELECT * EXCLUDE (ad, reason) FROM decoded_fetches WHERE reason IS NULL
