WITH m AS (
    SELECT year, airline_id, month, CAST(ceil(avg(arr_delay_minutes)) AS INTEGER) AS avg_delay
    FROM flights
    WHERE year IS NOT NULL AND airline_id IS NOT NULL AND month IS NOT NULL AND arr_delay_minutes IS NOT NULL
    GROUP BY year, airline_id, month
)
SELECT year, airline_id, CAST(airline_id AS VARCHAR) || ',' || chr(9)
       || string_agg('(' || month || ', ' || avg_delay || ')', ', ' ORDER BY month) AS report
FROM m GROUP BY year, airline_id
