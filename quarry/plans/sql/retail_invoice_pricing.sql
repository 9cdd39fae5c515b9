WITH s AS (SELECT InvoiceNo, sum(Quantity * UnitPrice) AS subtotal FROM (SELECT DISTINCT * FROM retail_lines) WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0 GROUP BY 1),
r AS (SELECT *, CASE WHEN subtotal >= 5000 THEN 0.15 WHEN subtotal >= 2000 THEN 0.10 ELSE 0.0 END::DOUBLE AS discount_rate FROM s),
a AS (SELECT *, subtotal * discount_rate AS discount_amount, subtotal - subtotal * discount_rate AS discounted_total FROM r)
SELECT InvoiceNo, subtotal, discount_rate, discount_amount, discounted_total,
       CASE WHEN discounted_total >= 3000 THEN 0.0 ELSE 120.0 END AS shipping_fee, discounted_total * 0.18 AS tax_amount,
       discounted_total + discounted_total * 0.18 + CASE WHEN discounted_total >= 3000 THEN 0.0 ELSE 120.0 END AS grand_total FROM a
