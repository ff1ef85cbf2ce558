WITH g AS (
    SELECT *, count(*) AS n_copies FROM flights GROUP BY ALL
), f AS (
    SELECT g.*, unnest(range(1, n_copies + 1)) AS copy_no FROM g
), checked AS (
    SELECT f.*,
           f.airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airlines a WHERE a.airline_id = f.airline_id)
               AS unknown_airline,
           NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_code = f.origin)
               OR NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_code = f.dest) AS unknown_airport
    FROM f
), reasons AS (
    SELECT 'missing_date' AS reason, * FROM checked WHERE flight_date IS NULL
    UNION ALL SELECT 'date_mismatch', * FROM checked
        WHERE flight_date IS NOT NULL AND (year <> year(flight_date) OR month <> month(flight_date))
    UNION ALL SELECT 'missing_airline', * FROM checked WHERE airline_id IS NULL
    UNION ALL SELECT 'bad_airport', * FROM checked
        WHERE NOT coalesce(regexp_full_match(origin, '[A-Z]{3}'), false)
           OR NOT coalesce(regexp_full_match(dest, '[A-Z]{3}'), false)
    UNION ALL SELECT 'missing_flag', * FROM checked WHERE cancelled IS NULL OR diverted IS NULL
    UNION ALL SELECT 'unknown_airline', * FROM checked WHERE unknown_airline
    UNION ALL SELECT 'unknown_airport', * FROM checked WHERE unknown_airport
    UNION ALL SELECT 'incomplete', * FROM checked
        WHERE cancelled = 0 AND diverted = 0 AND (dep_time IS NULL OR arr_time IS NULL OR arr_delay_minutes IS NULL)
    UNION ALL SELECT 'repeat', * FROM checked WHERE copy_no > 1
)
SELECT reason, flight_date, unique_carrier, flight_num, origin, dest, received_at FROM reasons
