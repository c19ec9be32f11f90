SELECT * FROM store_rows
