WITH g AS (SELECT StockCode, bool_or(NOT starts_with(InvoiceNo, 'C') AND Quantity > 0) AS s, bool_or(starts_with(InvoiceNo, 'C')) AS c
           FROM retail_lines GROUP BY 1)
SELECT StockCode, CASE WHEN NOT regexp_matches(StockCode, '[0-9]') THEN 'adjustment' WHEN s AND c THEN 'both' WHEN s THEN 'only_sales'
                       WHEN c THEN 'only_cancellations' ELSE 'neither' END AS status FROM g
