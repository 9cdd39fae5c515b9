WITH clean AS (
  SELECT InvoiceNo, StockCode, coalesce(regexp_replace(Description, '^\s+|\s+$', '', 'g'), 'Unknown product') AS Description,
         Quantity, InvoiceDate, UnitPrice, CustomerID, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country,
         Quantity * UnitPrice AS LineRevenue, strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, hour(InvoiceDate) AS InvoiceHour,
         dayname(InvoiceDate) AS DayName
  FROM (SELECT DISTINCT * FROM retail_lines) d
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0)
SELECT InvoiceNo, min(InvoiceDate) AS invoice_date, min(CustomerID) AS customer_id, min(Country) AS country,
       sum(LineRevenue) AS basket_revenue, sum(Quantity) AS units, count(DISTINCT StockCode) AS distinct_products
FROM clean GROUP BY 1
