WITH RECURSIVE legs AS (
    SELECT DISTINCT flight_date, origin, dest, dep_time, arr_time FROM flights
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time < arr_time
      AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
), journeys AS (
    SELECT flight_date, dest, arr_time, 1 AS n_legs FROM legs WHERE origin = 'ORD'
    UNION
    SELECT j.flight_date, l.dest, l.arr_time, j.n_legs + 1
    FROM journeys j JOIN legs l ON l.flight_date = j.flight_date AND l.origin = j.dest AND j.arr_time < l.dep_time
), best AS (
    SELECT flight_date, dest, min(arr_time) AS arr_time, min(arr_time) FILTER (WHERE n_legs = 1) AS direct_arr_time
    FROM journeys WHERE dest <> 'ORD' GROUP BY ALL
)
SELECT flight_date, dest, arr_time, min(n_legs)::INT AS n_legs, any_value(direct_arr_time) AS direct_arr_time
FROM best JOIN journeys USING (flight_date, dest, arr_time) GROUP BY ALL
