WITH d AS (SELECT DISTINCT * FROM retail_lines),
f AS (SELECT StockCode, regexp_replace(Country, '^\s+|\s+$', '', 'g') AS Country,
             CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0 THEN Quantity END AS sold,
             CASE WHEN starts_with(InvoiceNo, 'C') AND Quantity < 0 THEN -Quantity END AS returned FROM d),
g AS (SELECT * FROM f WHERE sold IS NOT NULL OR returned IS NOT NULL)
SELECT 'product' AS dimension, StockCode AS value, coalesce(sum(sold), 0) AS sold_units, coalesce(sum(returned), 0) AS returned_units,
       CASE WHEN coalesce(sum(sold), 0) = 0 THEN NULL ELSE coalesce(sum(returned), 0)::DOUBLE / sum(sold) END AS return_rate FROM g GROUP BY 2
UNION ALL
SELECT 'country', Country, coalesce(sum(sold), 0), coalesce(sum(returned), 0),
       CASE WHEN coalesce(sum(sold), 0) = 0 THEN NULL ELSE coalesce(sum(returned), 0)::DOUBLE / sum(sold) END FROM g GROUP BY 2
