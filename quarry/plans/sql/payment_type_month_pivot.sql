SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
  coalesce(sum(p.payment_value) FILTER (WHERE p.payment_type = 'credit_card'), 0) AS credit_card,
  coalesce(sum(p.payment_value) FILTER (WHERE p.payment_type = 'bank_slip'), 0) AS bank_slip,
  coalesce(sum(p.payment_value) FILTER (WHERE p.payment_type = 'voucher'), 0) AS voucher,
  coalesce(sum(p.payment_value) FILTER (WHERE p.payment_type = 'debit_card'), 0) AS debit_card,
  coalesce(sum(p.payment_value) FILTER (WHERE p.payment_type = 'not_defined'), 0) AS not_defined,
  sum(p.payment_value) AS total
FROM mkt_payments p JOIN mkt_orders o ON o.order_id = p.order_id GROUP BY 1
