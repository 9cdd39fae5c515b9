WITH k AS (SELECT * FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0),
d AS (SELECT StockCode, Description, count(*) AS n FROM k WHERE Description IS NOT NULL GROUP BY 1, 2),
m AS (SELECT StockCode, arg_max(Description, (n, -1 * 0)) AS description FROM (
        SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, Description) AS rn FROM d) WHERE rn = 1 GROUP BY 1),
s AS (SELECT StockCode, sum(Quantity) AS units_sold, sum(Quantity * UnitPrice) AS total_revenue, count(DISTINCT InvoiceNo) AS invoice_count
      FROM k GROUP BY 1)
SELECT s.StockCode, units_sold, total_revenue, invoice_count, m.description, dense_rank() OVER (ORDER BY units_sold DESC) AS units_rank
FROM s LEFT JOIN m USING (StockCode)
