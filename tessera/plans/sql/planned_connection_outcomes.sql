WITH legs AS (
    SELECT *, coalesce(cancelled = 1, false) OR coalesce(diverted = 1, false) AS off FROM flights
    WHERE flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
), trips AS (
    SELECT a.dest AS hub,
           CASE WHEN a.off OR b.off THEN 'cancelled'
                WHEN a.arr_delay IS NULL OR b.dep_delay IS NULL THEN 'unknown'
                WHEN a.crs_arr_time // 100 * 60 + a.crs_arr_time % 100 + a.arr_delay
                     < b.crs_dep_time // 100 * 60 + b.crs_dep_time % 100 + b.dep_delay THEN 'made'
                ELSE 'missed' END AS outcome
    FROM legs a JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.crs_arr_time < b.crs_dep_time
    WHERE a.origin = 'ORD' AND a.dest <> 'JFK' AND a.crs_dep_time < a.crs_arr_time AND b.dest = 'JFK' AND b.origin <> 'ORD'
)
SELECT hub, count(*) AS n_planned, count(*) FILTER (WHERE outcome = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE outcome = 'unknown') AS n_unknown, count(*) FILTER (WHERE outcome = 'made') AS n_made,
       count(*) FILTER (WHERE outcome = 'missed') AS n_missed,
       n_missed / nullif(n_made + n_missed, 0) AS missed_share
FROM trips GROUP BY hub
