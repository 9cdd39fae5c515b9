WITH sold AS (
  SELECT regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country, StockCode, InvoiceDate FROM retail_lines
  WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0),
before AS (SELECT DISTINCT Country, StockCode FROM sold WHERE InvoiceDate < DATE '2023-06-01'),
since AS (SELECT DISTINCT Country, StockCode FROM sold WHERE InvoiceDate >= DATE '2023-06-01'),
codes AS (
  SELECT *, 'kept' AS period FROM (SELECT * FROM before INTERSECT SELECT * FROM since)
  UNION ALL SELECT *, 'dropped' FROM (SELECT * FROM before EXCEPT SELECT * FROM since)
  UNION ALL SELECT *, 'added' FROM (SELECT * FROM since EXCEPT SELECT * FROM before))
SELECT Country, count(*) FILTER (WHERE period <> 'added') AS codes_before, count(*) FILTER (WHERE period <> 'dropped') AS codes_since,
       count(*) FILTER (WHERE period = 'kept') AS kept, count(*) FILTER (WHERE period = 'dropped') AS dropped,
       count(*) FILTER (WHERE period = 'added') AS added
FROM codes GROUP BY 1
