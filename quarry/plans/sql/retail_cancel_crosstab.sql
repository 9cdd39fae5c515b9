WITH f AS (SELECT (Quantity <= 0)::VARCHAR AS q, starts_with(InvoiceNo, 'C')::VARCHAR AS c FROM retail_lines),
cb AS (SELECT coalesce(q, 'All') AS quantity_non_positive, coalesce(c, 'All') AS cancelled_invoice, count(*) AS rows FROM f GROUP BY CUBE (q, c)),
g AS (SELECT a.v AS quantity_non_positive, b.v AS cancelled_invoice FROM (VALUES ('true'), ('false'), ('All')) a(v), (VALUES ('true'), ('false'), ('All')) b(v))
SELECT g.quantity_non_positive, g.cancelled_invoice, coalesce(cb.rows, 0) AS rows FROM g LEFT JOIN cb USING (quantity_non_positive, cancelled_invoice)
