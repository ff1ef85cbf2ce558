WITH legs AS (
    SELECT * FROM flights
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
      AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
      AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
)
SELECT avg(a.arr_delay_minutes + b.arr_delay_minutes) AS avg_delay
FROM legs a JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time
WHERE a.origin = 'ORD' AND b.dest = 'JFK'
