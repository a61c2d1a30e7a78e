-- Net return credits per customer as payer, as orderer and as receiver.
SELECT
    role,
    coalesce(customer, 0) AS customer_key,
    count(*) AS line_count,
    count(DISTINCT (gl_cmp_key, so_brnch_key, so_rthdr_key)) AS return_count,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_credit
FROM (
    SELECT
        *,
        unnest(['billing', 'ordering', 'receiving']) AS role,
        unnest([billing_customer_code, ordering_customer_id, receiving_customer_id]) AS customer
    FROM allocated_lines
    JOIN return_line_attributes USING (gl_cmp_key, so_brnch_key, so_rthdr_key, so_rtdtl_key)
)
GROUP BY ALL
