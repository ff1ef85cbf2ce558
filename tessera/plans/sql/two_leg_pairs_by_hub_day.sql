WITH legs AS (
    SELECT * FROM flights
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
      AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
      AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
), a AS (SELECT flight_date, dest AS hub, arr_time FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
b AS (SELECT flight_date, origin AS hub, dep_time FROM legs WHERE dest = 'JFK' AND origin <> 'ORD'),
hubs AS (SELECT flight_date, hub FROM a UNION SELECT flight_date, hub FROM b)
SELECT h.flight_date, h.hub,
       (SELECT count(*) FROM a WHERE a.flight_date = h.flight_date AND a.hub = h.hub) AS n_first,
       (SELECT count(*) FROM b WHERE b.flight_date = h.flight_date AND b.hub = h.hub) AS n_second,
       (SELECT count(*) FROM a JOIN b ON a.flight_date = b.flight_date AND a.hub = b.hub AND a.arr_time < b.dep_time
        WHERE a.flight_date = h.flight_date AND a.hub = h.hub) AS n_trips
FROM hubs h
