SELECT payment_type, count(*) AS payment_count, min(payment_value) AS minimum_payment, max(payment_value) AS maximum_payment,
       avg(payment_value) AS average_payment, sum(payment_value) AS total_payment
FROM mkt_payments WHERE payment_type <> 'not_defined' GROUP BY payment_type
