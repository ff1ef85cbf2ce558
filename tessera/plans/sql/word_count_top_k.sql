WITH words AS (
    SELECT * FROM (SELECT line_id, file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
                   FROM text_lines) WHERE word <> ''
), counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
