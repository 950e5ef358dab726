-- Profiles created per UTC calendar month.
SELECT strftime(epoch_ms(create_date), '%Y-%m') AS reg_month, count(*) AS cnt FROM demography GROUP BY 1
