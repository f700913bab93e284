SELECT StoreID AS store_id, PaymentMethod AS payment_method, count(*) AS invoices,
       sum(NumberOfItems) AS items, sum(TotalAmount) AS total, min(TotalAmount) AS min_amount,
       max(TotalAmount) AS max_amount, avg(TotalAmount) AS mean_amount,
       epoch_ms(min(CreatedTime)) AS first_at, epoch_ms(max(CreatedTime)) AS last_at
FROM invoices GROUP BY StoreID, PaymentMethod
