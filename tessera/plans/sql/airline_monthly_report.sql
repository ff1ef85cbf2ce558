WITH m AS (
    SELECT airline_id, month, CAST(ceil(avg(arr_delay_minutes)) AS INTEGER) AS avg_delay
    FROM flights
    WHERE year = 2008 AND airline_id IS NOT NULL AND month IS NOT NULL AND arr_delay_minutes IS NOT NULL
    GROUP BY airline_id, month
), r AS (
    SELECT airline_id, CAST(airline_id AS VARCHAR) || ',' || chr(9)
           || string_agg('(' || month || ', ' || avg_delay || ')', ', ' ORDER BY month) AS report
    FROM m GROUP BY airline_id
)
SELECT airline_id, CAST((((((((CAST(('0x' || substr(d, 1, 8)) AS UBIGINT) % 10) * 4294967296 + CAST(('0x' || substr(d, 9, 8)) AS UBIGINT)) % 10) * 4294967296
              + CAST(('0x' || substr(d, 17, 8)) AS UBIGINT)) % 10) * 4294967296 + CAST(('0x' || substr(d, 25, 8)) AS UBIGINT)) % 10) AS INTEGER) AS shard, report
FROM (SELECT *, md5(unhex(printf('%08X', CAST(airline_id AS BIGINT) & 4294967295))) AS d FROM r)
