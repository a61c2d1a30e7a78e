-- Per company, source and accounting month, what was entered after that month had ended.
SELECT
    gl_cmp_key, gl_interface_srce,
    date_trunc('month', booked_on)::DATE AS month,
    count(*) AS line_count,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(abs(booked)) FILTER (is_late), 0)::DECIMAL(28, 4) AS late_amount,
    max(entered_on - booked_on)::INTEGER AS max_lag_days
FROM (
    SELECT
        *,
        (gl_interface_date AT TIME ZONE 'UTC')::DATE AS booked_on,
        (gl_interface_crtdt AT TIME ZONE 'UTC')::DATE AS entered_on,
        date_trunc('month', entered_on) > date_trunc('month', booked_on) AS is_late
    FROM ledger_lines
)
WHERE is_late IS NOT NULL
GROUP BY ALL
