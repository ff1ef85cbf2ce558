WITH m AS (
    SELECT airline_id, month, CAST(ceil(avg(arr_delay_minutes)) AS INTEGER) AS avg_delay
    FROM flights
    WHERE year = 2008 AND airline_id IS NOT NULL AND month IS NOT NULL AND arr_delay_minutes IS NOT NULL
    GROUP BY airline_id, month
), r AS (
    SELECT airline_id, CAST(airline_id AS VARCHAR) || ',' || chr(9)
           || string_agg('(' || month || ', ' || avg_delay || ')', ', ' ORDER BY month) AS report
    FROM m GROUP BY airline_id
)
SELECT r.airline_id, a.unique_carrier, a.airline_name, r.report
FROM r LEFT JOIN airlines a ON a.airline_id = r.airline_id
