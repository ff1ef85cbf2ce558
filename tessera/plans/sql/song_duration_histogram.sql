SELECT CAST(10 * floor(duration / 10) AS DOUBLE) AS band_start, count(*) AS n_songs
FROM songs WHERE duration IS NOT NULL AND NOT isnan(duration) GROUP BY 1
