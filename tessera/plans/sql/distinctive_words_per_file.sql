WITH words AS (
    SELECT * FROM (SELECT line_id, file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
                   FROM text_lines) WHERE word <> ''
), counts AS (
    SELECT file_name, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS n_holding,
           (SELECT count(DISTINCT file_name) FROM words) AS n_files
    FROM words GROUP BY file_name, word
), scored AS (
    SELECT file_name, word, count, round(count * ln(n_files / n_holding), 6) AS score FROM counts WHERE n_holding < n_files
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INT AS rank, word, count, score
FROM scored QUALIFY rank <= 10
