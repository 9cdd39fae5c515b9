WITH n AS (SELECT *, CASE WHEN starts_with(InvoiceNo, 'C') THEN 'Cancellation / return' ELSE 'Stock or administrative adjustment' END AS reason_group
           FROM retail_lines WHERE Quantity < 0)
SELECT reason_group, count(*) AS rows, sum(-Quantity) AS units_removed, count(*) FILTER (WHERE CustomerID IS NULL) AS missing_customer_rows,
       sum(greatest(-Quantity * UnitPrice, 0)) AS estimated_loss FROM n GROUP BY 1
UNION ALL
SELECT 'All', count(*), coalesce(sum(-Quantity), 0), count(*) FILTER (WHERE CustomerID IS NULL), coalesce(sum(greatest(-Quantity * UnitPrice, 0)), 0) FROM n
