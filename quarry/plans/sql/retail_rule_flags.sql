WITH n AS (SELECT count(*) AS total FROM retail_lines),
dup AS (SELECT coalesce(sum(c), 0) AS rows FROM (SELECT count(*) AS c FROM retail_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country HAVING count(*) > 1)),
r AS (
  SELECT 'exact_duplicate' AS rule, (SELECT rows FROM dup) AS affected_rows
  UNION ALL SELECT 'cancelled_invoice', count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) FROM retail_lines
  UNION ALL SELECT 'quantity_non_positive', count(*) FILTER (WHERE Quantity <= 0) FROM retail_lines
  UNION ALL SELECT 'price_non_positive', count(*) FILTER (WHERE UnitPrice <= 0) FROM retail_lines
  UNION ALL SELECT 'customer_missing', count(*) FILTER (WHERE CustomerID IS NULL) FROM retail_lines
  UNION ALL SELECT 'description_missing_or_blank', count(*) FILTER (WHERE Description IS NULL OR regexp_full_match(Description, '\s*')) FROM retail_lines
  UNION ALL SELECT 'date_invalid', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM retail_lines)
SELECT rule, affected_rows, 100.0 * affected_rows / (SELECT total FROM n) AS affected_pct FROM r
