-- uses: winners
SELECT unnest(silver),
    if(json_type(message, '$.ct') = 'VARCHAR', message ->> '$.ct', NULL) AS contract_type
FROM winners ANTI JOIN silver_klines USING (event_time, symbol)
UNION ALL BY NAME
SELECT * FROM silver_klines
