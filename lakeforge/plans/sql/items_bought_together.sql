WITH i AS (SELECT InvoiceNumber, any_value(InvoiceLineItems) AS items FROM invoices GROUP BY InvoiceNumber),
h AS (SELECT DISTINCT InvoiceNumber, item FROM (SELECT InvoiceNumber, unnest(items).ItemCode AS item FROM i) WHERE item IS NOT NULL),
c AS (SELECT item, count(*) AS n FROM h GROUP BY item),
p AS (SELECT a.item AS item1, b.item AS item2, count(*) AS together
      FROM h a JOIN h b ON a.InvoiceNumber = b.InvoiceNumber AND a.item < b.item GROUP BY ALL),
t AS (SELECT count(DISTINCT InvoiceNumber) AS n FROM h)
SELECT item1, item2, together, together / t.n AS support, together / c1.n AS confidence, together / c2.n AS reverse_confidence,
       together * t.n / (c1.n * c2.n) AS lift
FROM p JOIN c c1 ON item1 = c1.item JOIN c c2 ON item2 = c2.item, t
