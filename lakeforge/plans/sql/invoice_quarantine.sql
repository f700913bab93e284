WITH i AS (SELECT InvoiceNumber, count(*) AS copies, any_value(NumberOfItems) AS stated, any_value(TotalAmount) AS amount,
                  coalesce(len(any_value(InvoiceLineItems)), 0) AS items,
                  coalesce(list_sum(list_transform(any_value(InvoiceLineItems), lambda x: x.TotalValue)), 0) AS total
           FROM invoices GROUP BY InvoiceNumber),
f AS (SELECT InvoiceNumber, copies, items = 0 AS no_items, stated IS DISTINCT FROM items AS count_differs,
             NOT coalesce(abs(amount - total) <= 0.005, false) AS total_differs FROM i)
SELECT * FROM f WHERE no_items OR count_differs OR total_differs
