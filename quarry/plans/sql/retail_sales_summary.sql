WITH clean AS (
  SELECT InvoiceNo, StockCode, coalesce(regexp_replace(Description, '^\s+|\s+$', '', 'g'), 'Unknown product') AS Description,
         Quantity, InvoiceDate, UnitPrice, CustomerID, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country,
         Quantity * UnitPrice AS LineRevenue, strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, hour(InvoiceDate) AS InvoiceHour,
         dayname(InvoiceDate) AS DayName
  FROM (SELECT DISTINCT * FROM retail_lines) d
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0)
SELECT 'month' AS dimension, InvoiceMonth AS value, NULL::VARCHAR AS description, sum(LineRevenue) AS revenue, sum(Quantity) AS units,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers FROM clean GROUP BY 2
UNION ALL SELECT 'country', Country, NULL, sum(LineRevenue), sum(Quantity), count(DISTINCT InvoiceNo), count(DISTINCT CustomerID) FROM clean GROUP BY 2
UNION ALL SELECT 'product', StockCode, Description, sum(LineRevenue), sum(Quantity), count(DISTINCT InvoiceNo), count(DISTINCT CustomerID)
FROM clean GROUP BY 2, 3
