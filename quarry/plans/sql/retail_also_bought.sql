WITH held AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0 AND regexp_matches(StockCode, '[0-9]')),
pairs AS (
  SELECT a.StockCode, b.StockCode AS companion, count(*) AS invoices_together
  FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL),
totals AS (SELECT StockCode, count(*) AS invoices FROM held GROUP BY 1)
SELECT StockCode, row_number() OVER (PARTITION BY StockCode ORDER BY invoices_together DESC, companion) AS rank,
       companion, invoices_together, invoices_together / invoices AS share
FROM pairs JOIN totals USING (StockCode) QUALIFY rank <= 3
