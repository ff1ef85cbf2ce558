SELECT airline_id, month, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, count(*) FILTER (WHERE diverted = 1) AS n_diverted,
       count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_share,
       count(*) FILTER (WHERE diverted = 1) / count(*) AS diverted_share
FROM flights WHERE year = 2008 AND airline_id IS NOT NULL GROUP BY airline_id, month
