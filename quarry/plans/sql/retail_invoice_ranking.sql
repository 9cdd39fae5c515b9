WITH i AS (SELECT InvoiceNo, sum(Quantity * UnitPrice) AS total_amount, sum(Quantity) AS total_quantity, count(*) AS total_items
           FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0 GROUP BY 1),
r AS (SELECT *, dense_rank() OVER (ORDER BY total_amount DESC) AS amount_rank FROM i)
(SELECT 'top' AS side, InvoiceNo, total_amount, total_quantity, total_items, amount_rank FROM r ORDER BY total_amount DESC, InvoiceNo LIMIT 100)
UNION ALL
(SELECT 'bottom', InvoiceNo, total_amount, total_quantity, total_items, amount_rank FROM r ORDER BY total_amount ASC, InvoiceNo LIMIT 100)
