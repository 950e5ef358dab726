-- Price rows with exact repeats removed.
SELECT DISTINCT city_id, product_id, price FROM prices
