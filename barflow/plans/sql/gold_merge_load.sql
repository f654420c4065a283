-- uses: compared_rows
SELECT unnest(coalesce(expected, held)),
    CASE
        WHEN held IS NULL THEN 'inserted'
        WHEN expected IS NULL THEN 'kept'
        WHEN expected IS DISTINCT FROM held THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM compared_rows
