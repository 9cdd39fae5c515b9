SELECT payment_installments, count(*) AS payment_count, min(payment_value) AS minimum_payment, max(payment_value) AS maximum_payment,
       avg(payment_value) AS average_payment, sum(payment_value) AS total_payment
FROM mkt_payments WHERE payment_type = 'credit_card' AND payment_installments BETWEEN 1 AND 12
GROUP BY payment_installments HAVING count(*) >= 100
