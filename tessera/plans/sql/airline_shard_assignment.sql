SELECT airline_id, CAST((((((((CAST(('0x' || substr(d, 1, 8)) AS UBIGINT) % 10) * 4294967296 + CAST(('0x' || substr(d, 9, 8)) AS UBIGINT)) % 10) * 4294967296
              + CAST(('0x' || substr(d, 17, 8)) AS UBIGINT)) % 10) * 4294967296 + CAST(('0x' || substr(d, 25, 8)) AS UBIGINT)) % 10) AS INTEGER) AS shard
FROM (SELECT airline_id, md5(unhex(printf('%08X', CAST(airline_id AS BIGINT) & 4294967295))) AS d
      FROM (SELECT DISTINCT airline_id FROM flights WHERE airline_id IS NOT NULL))
