WITH flown AS (
    SELECT row_number() OVER () AS id, * FROM flights
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time < arr_time
      AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0
      AND tail_num IS NOT NULL AND dep_delay_minutes IS NOT NULL
), before AS (
    SELECT b.id, a.dest, a.arr_delay_minutes, rank() OVER (PARTITION BY b.id ORDER BY a.arr_time DESC) AS place
    FROM flown b JOIN flown a ON a.tail_num = b.tail_num AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time
), inbound AS (
    SELECT b.id, max(a.arr_delay_minutes) AS delay_in
    FROM flown b JOIN before a ON a.id = b.id AND a.place = 1 AND a.dest = b.origin GROUP BY b.id
)
SELECT origin AS airport, count(*) AS n_departures, count(delay_in) AS n_turnarounds,
       count(*) FILTER (WHERE delay_in >= 15) AS n_late_in,
       count(*) FILTER (WHERE delay_in IS NOT NULL AND dep_delay_minutes >= 15) AS n_late_out,
       count(*) FILTER (WHERE delay_in >= 15 AND dep_delay_minutes >= 15) AS n_late_both
FROM flown LEFT JOIN inbound USING (id) GROUP BY origin
