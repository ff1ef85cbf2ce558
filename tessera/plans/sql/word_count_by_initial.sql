WITH words AS (
    SELECT * FROM (SELECT line_id, file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
                   FROM text_lines) WHERE word <> ''
)
SELECT CAST(position(lower(substring(word, 1, 1)) IN 'mnopq') - 1 AS INTEGER) AS shard, word, count(*) AS count
FROM words
WHERE length(lower(substring(word, 1, 1))) = 1 AND position(lower(substring(word, 1, 1)) IN 'mnopq') > 0
GROUP BY word
