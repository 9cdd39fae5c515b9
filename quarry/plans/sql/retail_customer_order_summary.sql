WITH clean AS (
  SELECT InvoiceNo, StockCode, coalesce(regexp_replace(Description, '^\s+|\s+$', '', 'g'), 'Unknown product') AS Description,
         Quantity, InvoiceDate, UnitPrice, CustomerID, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country,
         Quantity * UnitPrice AS LineRevenue, strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, hour(InvoiceDate) AS InvoiceHour,
         dayname(InvoiceDate) AS DayName
  FROM (SELECT DISTINCT * FROM retail_lines) d
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0)
SELECT CustomerID, list_sort(list(DISTINCT InvoiceNo)) AS invoices, list_sort(list(DISTINCT StockCode)) AS stock_codes,
       sum(Quantity) AS units, sum(LineRevenue) AS spend FROM clean WHERE CustomerID IS NOT NULL GROUP BY 1
