SELECT InvoiceNumber, epoch_ms(CreatedTime) AS created_utc,
       strftime(timezone('Asia/Kolkata', CAST(epoch_ms(CreatedTime) AS TIMESTAMP) AT TIME ZONE 'UTC'), '%Y-%m-%d') AS local_day,
       CAST(hour(timezone('Asia/Kolkata', CAST(epoch_ms(CreatedTime) AS TIMESTAMP) AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour
FROM invoices
