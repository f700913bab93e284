WITH i AS (SELECT InvoiceNumber, any_value(CustomerCardNo) AS card, any_value(CreatedTime) AS created, any_value(TotalAmount) AS amount
           FROM invoices WHERE CustomerCardNo IS NOT NULL GROUP BY InvoiceNumber),
c AS (SELECT card AS CustomerCardNo, make_timestamp(max(created) * 1000) AS last_purchase, count(*) AS purchases, round(sum(amount), 2) AS spend
      FROM i GROUP BY card)
SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY last_purchase) - 1) / count(*) OVER ()) AS INTEGER) AS recency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY purchases) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY spend) - 1) / count(*) OVER ()) AS INTEGER) AS spend_score
FROM c
