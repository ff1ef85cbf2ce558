WITH p AS (SELECT row_number() OVER () AS rid, track_id, duration FROM songs WHERE duration IS NOT NULL AND NOT isnan(duration)),
c AS (SELECT * FROM (VALUES (0, 10.0), (1, 30.0), (2, 60.0), (3, 100.0), (4, 160.0), (5, 260.0)) t(cluster_id, centroid)),
d AS (SELECT p.track_id, p.duration, c.cluster_id, abs(p.duration - c.centroid) AS distance,
             row_number() OVER (PARTITION BY p.rid ORDER BY abs(p.duration - c.centroid), c.cluster_id) AS rn
      FROM p, c)
SELECT track_id, duration, CAST(cluster_id AS INTEGER) AS cluster_id, distance FROM d WHERE rn = 1
