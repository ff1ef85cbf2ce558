WITH keyed AS (
    SELECT *,
           row_number() OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin
               ORDER BY received_at DESC, arr_delay_minutes DESC NULLS LAST, dep_time DESC NULLS LAST,
                        arr_time DESC NULLS LAST, cancelled DESC NULLS LAST, diverted DESC NULLS LAST,
                        dest DESC NULLS LAST) AS rn_last,
           row_number() OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin
               ORDER BY received_at ASC, arr_delay_minutes DESC NULLS LAST, dep_time DESC NULLS LAST,
                        arr_time DESC NULLS LAST, cancelled DESC NULLS LAST, diverted DESC NULLS LAST,
                        dest DESC NULLS LAST) AS rn_first
    FROM flights
    WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
)
SELECT flight_date, unique_carrier, flight_num, origin,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       max(arr_delay_minutes) FILTER (WHERE rn_first = 1) AS first_delay,
       max(arr_delay_minutes) FILTER (WHERE rn_last = 1) AS last_delay,
       count(*) AS n_reports,
       (max(arr_delay_minutes) FILTER (WHERE rn_first = 1)) IS DISTINCT FROM
       (max(arr_delay_minutes) FILTER (WHERE rn_last = 1)) AS changed
FROM keyed GROUP BY flight_date, unique_carrier, flight_num, origin
HAVING min(received_at) <> max(received_at)
