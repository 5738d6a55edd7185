WITH unbroken AS (
    SELECT printf('CUST%04d', row_number() OVER () - 1) AS customer_id FROM card_customers
)
SELECT customer_id, 'missing' AS problem FROM unbroken ANTI JOIN card_customers USING (customer_id)
UNION ALL
SELECT customer_id, 'unexpected' FROM card_customers ANTI JOIN unbroken USING (customer_id)
