-- uses: scores
-- Each score under its customer's contract and under their payment method.
SELECT model_name, p, y, unnest(['contract', 'payment_method']) AS segment_feature,
       coalesce(unnest([contract, payment_method]), '(unknown)') AS segment_value
FROM scores
LEFT JOIN (SELECT customer_id, min(contract) AS contract, min(payment_method) AS payment_method
           FROM subscribers GROUP BY customer_id) USING (customer_id)
