-- Per branch and month with a movement, what was owed at its start and end, counted claim by claim.
WITH spans AS (
    SELECT
        gl_cmp_key, so_brnch_key, credit,
        coalesce(date_trunc('month', returned_on)::DATE, '-infinity') AS owed_from,
        date_trunc('month', if(credited_on < returned_on, returned_on, credited_on))::DATE AS owed_until
    FROM claims
)
SELECT
    gl_cmp_key, so_brnch_key, nullif(month, '-infinity') AS month,
    sum(if(owed_from < month AND coalesce(owed_until >= month, true), credit, 0))::DECIMAL(28, 4) AS opening_owed,
    sum(if(owed_from = month, credit, 0))::DECIMAL(28, 4) AS accrued,
    sum(if(owed_until = month, credit, 0))::DECIMAL(28, 4) AS released,
    sum(if(owed_from <= month AND coalesce(owed_until > month, true), credit, 0))::DECIMAL(28, 4) AS closing_owed
FROM (SELECT DISTINCT gl_cmp_key, so_brnch_key, unnest([owed_from, owed_until]) AS month FROM spans)
JOIN spans USING (gl_cmp_key, so_brnch_key)
WHERE month IS NOT NULL
GROUP BY ALL
