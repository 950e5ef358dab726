-- Joined shop rows with case-mapped descriptions and price in hundreds.
SELECT p.product_id, lower(p.description) AS description_lower, upper(p.description) AS description_upper, c.price / 100.0 AS price_hundreds
FROM shop_products p JOIN shop_prices c ON p.product_id = c.product_id
