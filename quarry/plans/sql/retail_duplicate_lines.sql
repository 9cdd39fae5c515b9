SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS copies
FROM retail_lines GROUP BY ALL HAVING count(*) > 1
