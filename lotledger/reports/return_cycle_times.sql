-- Per branch and month of return: the days until the credit memo, and until its first ledger entry.
SELECT
    gl_cmp_key, so_brnch_key,
    date_trunc('month', returned_on)::DATE AS month,
    count(*) AS claims,
    count(credited_on) AS credited_claims,
    count(booked_on) AS booked_claims,
    avg(credited_on - returned_on) AS mean_days_to_memo,
    max(credited_on - returned_on)::INTEGER AS max_days_to_memo,
    avg(booked_on - returned_on) AS mean_days_to_ledger,
    max(booked_on - returned_on)::INTEGER AS max_days_to_ledger
FROM claims
LEFT JOIN (
    SELECT
        gl_cmp_key, in_brnch_key AS so_brnch_key, ar_dbcrm_key,
        min(gl_interface_crtdt AT TIME ZONE 'UTC')::DATE AS booked_on
    FROM memo_postings
    GROUP BY ALL
) USING (gl_cmp_key, so_brnch_key, ar_dbcrm_key)
WHERE returned_on IS NOT NULL
GROUP BY ALL
