WITH keyed AS (
    SELECT *, row_number() OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin
        ORDER BY received_at DESC, arr_delay_minutes DESC NULLS LAST, dep_time DESC NULLS LAST,
                 arr_time DESC NULLS LAST, cancelled DESC NULLS LAST, diverted DESC NULLS LAST,
                 dest DESC NULLS LAST, airline_id DESC NULLS LAST, year DESC NULLS LAST,
                 month DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin) AS n_reports
    FROM flights
    WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
)
SELECT airline_id, month, count(*) AS n_flights, CAST(ceil(avg(arr_delay_minutes)) AS INTEGER) AS avg_delay
FROM keyed WHERE rn = 1 AND year = 2008 AND airline_id IS NOT NULL AND arr_delay_minutes IS NOT NULL
GROUP BY airline_id, month
