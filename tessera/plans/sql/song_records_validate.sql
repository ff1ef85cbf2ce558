WITH g AS (
    SELECT *, count(*) AS n_copies FROM songs GROUP BY ALL
), s AS (
    SELECT g.*, unnest(range(1, n_copies + 1)) AS copy_no FROM g
), reasons AS (
    SELECT 'missing_duration' AS reason, * FROM s WHERE duration IS NULL OR isnan(duration)
    UNION ALL SELECT 'negative_duration', * FROM s WHERE duration < 0
    UNION ALL SELECT 'bad_track_id', * FROM s WHERE NOT coalesce(regexp_full_match(track_id, 'TR[A-Z0-9]{16}'), false)
    UNION ALL SELECT 'repeat', * FROM s WHERE copy_no > 1
)
SELECT reason, track_id, artist_id, duration FROM reasons
