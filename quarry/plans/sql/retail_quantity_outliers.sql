WITH q AS (SELECT quantile_cont(Quantity, 0.25) AS q1, quantile_cont(Quantity, 0.75) AS q3 FROM retail_lines WHERE Quantity > 0)
SELECT r.*, q.q3 + 1.5 * (q.q3 - q.q1) AS fence FROM retail_lines r, q WHERE r.Quantity > q.q3 + 1.5 * (q.q3 - q.q1)
