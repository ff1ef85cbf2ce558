WITH words AS (
    SELECT * FROM (SELECT line_id, file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
                   FROM text_lines) WHERE word <> ''
)
SELECT file_name, word, count(*) AS count FROM words GROUP BY file_name, word
