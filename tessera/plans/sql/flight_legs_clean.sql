SELECT flight_date, airline_id, origin, dest, dep_time, arr_time, arr_delay_minutes FROM flights
WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
  AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
