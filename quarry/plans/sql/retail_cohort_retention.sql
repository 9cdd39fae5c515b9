WITH s AS (SELECT DISTINCT "CustomerID" AS c, date_trunc('month', "InvoiceDate")::DATE AS m FROM retail_lines
           WHERE "CustomerID" IS NOT NULL AND "InvoiceDate" IS NOT NULL AND NOT starts_with("InvoiceNo", 'C')
             AND "Quantity" > 0 AND "UnitPrice" > 0),
f AS (SELECT c, m, min(m) OVER (PARTITION BY c) AS cohort FROM s),
n AS (SELECT cohort, count(DISTINCT c) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INTEGER AS months_since, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM f JOIN n USING (cohort) GROUP BY cohort, m, cohort_size
