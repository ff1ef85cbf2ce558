SELECT airline_id, year, month, count(*) AS n_flown,
       count(*) FILTER (WHERE arr_del15 = 0) AS n_on_time,
       count(*) FILTER (WHERE arr_del15 = 0) / count(*) AS on_time_share
FROM flights
WHERE airline_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND cancelled = 0 AND diverted = 0 AND arr_del15 IS NOT NULL
GROUP BY airline_id, year, month
