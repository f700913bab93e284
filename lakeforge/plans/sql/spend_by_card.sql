SELECT CustomerCardNo AS card,
       CAST(round(CAST(sum(TotalAmount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS spend,
       count(*) AS invoices
FROM invoices WHERE CustomerCardNo IS NOT NULL GROUP BY CustomerCardNo
