-- Where a row lies in the files is the store's choice, so only the values are stated.
SELECT * FROM store_rows
