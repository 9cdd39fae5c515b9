SELECT 'Quantity' AS column_name, count(Quantity) AS count, avg(Quantity) AS mean, stddev_samp(Quantity) AS std, min(Quantity)::DOUBLE AS min,
  quantile_cont(Quantity, 0.01) AS p01, quantile_cont(Quantity, 0.05) AS p05, quantile_cont(Quantity, 0.25) AS p25, quantile_cont(Quantity, 0.5) AS p50,
  quantile_cont(Quantity, 0.75) AS p75, quantile_cont(Quantity, 0.95) AS p95, quantile_cont(Quantity, 0.99) AS p99, max(Quantity)::DOUBLE AS max
FROM retail_lines
UNION ALL
SELECT 'UnitPrice', count(UnitPrice), avg(UnitPrice), stddev_samp(UnitPrice), min(UnitPrice),
  quantile_cont(UnitPrice, 0.01), quantile_cont(UnitPrice, 0.05), quantile_cont(UnitPrice, 0.25), quantile_cont(UnitPrice, 0.5),
  quantile_cont(UnitPrice, 0.75), quantile_cont(UnitPrice, 0.95), quantile_cont(UnitPrice, 0.99), max(UnitPrice) FROM retail_lines
