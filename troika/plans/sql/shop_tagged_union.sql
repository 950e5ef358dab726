-- Product names and prices as one tagged record set, malformed records dropped.
SELECT * FROM (
  SELECT CAST(product_id AS VARCHAR) AS key, 'name' AS tag, trim(description, ' ' || chr(9) || chr(10) || chr(13)) AS value FROM shop_products
  UNION ALL
  SELECT CAST(product_id AS VARCHAR), 'price', printf('%.2f', price) FROM shop_prices
) WHERE key IS NOT NULL AND value IS NOT NULL AND value <> ''
