WITH clean AS (
  SELECT InvoiceNo, StockCode, coalesce(regexp_replace(Description, '^\s+|\s+$', '', 'g'), 'Unknown product') AS Description,
         Quantity, InvoiceDate, UnitPrice, CustomerID, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country,
         Quantity * UnitPrice AS LineRevenue, strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, hour(InvoiceDate) AS InvoiceHour,
         dayname(InvoiceDate) AS DayName
  FROM (SELECT DISTINCT * FROM retail_lines) d
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0), k AS (SELECT * FROM clean WHERE CustomerID IS NOT NULL)
SELECT CustomerID, max(InvoiceDate) AS last_purchase,
       date_diff('day', max(InvoiceDate)::date, (SELECT max(InvoiceDate)::date + 1 FROM k)) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency, sum(LineRevenue) AS monetary FROM k GROUP BY 1
