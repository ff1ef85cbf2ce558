WITH m AS (
    SELECT month, airline_id, avg(arr_delay_minutes) AS mean_delay
    FROM flights
    WHERE year = 2008 AND airline_id IS NOT NULL AND month IS NOT NULL AND arr_delay_minutes IS NOT NULL
    GROUP BY month, airline_id
)
SELECT month, airline_id, mean_delay,
       CAST(rank() OVER (PARTITION BY month ORDER BY mean_delay DESC) AS INTEGER) AS delay_rank
FROM m
