WITH late AS (
    SELECT * FROM flights
    WHERE year = 2008 AND airline_id IS NOT NULL
      AND (carrier_delay IS NOT NULL OR weather_delay IS NOT NULL OR nas_delay IS NOT NULL
           OR security_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL)
), agg AS (
    SELECT airline_id, month, count(*) AS n_late,
           coalesce(sum(carrier_delay), 0.0) AS carrier_delay_minutes,
           coalesce(sum(weather_delay), 0.0) AS weather_delay_minutes,
           coalesce(sum(nas_delay), 0.0) AS nas_delay_minutes,
           coalesce(sum(security_delay), 0.0) AS security_delay_minutes,
           coalesce(sum(late_aircraft_delay), 0.0) AS late_aircraft_delay_minutes
    FROM late GROUP BY airline_id, month
), t AS (
    SELECT *, carrier_delay_minutes + weather_delay_minutes + nas_delay_minutes
              + security_delay_minutes + late_aircraft_delay_minutes AS total FROM agg
)
SELECT airline_id, month, n_late, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes,
       security_delay_minutes, late_aircraft_delay_minutes,
       CASE WHEN total > 0 THEN carrier_delay_minutes / total END AS carrier_delay_share,
       CASE WHEN total > 0 THEN weather_delay_minutes / total END AS weather_delay_share,
       CASE WHEN total > 0 THEN nas_delay_minutes / total END AS nas_delay_share,
       CASE WHEN total > 0 THEN security_delay_minutes / total END AS security_delay_share,
       CASE WHEN total > 0 THEN late_aircraft_delay_minutes / total END AS late_aircraft_delay_share
FROM t
