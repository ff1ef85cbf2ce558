WITH words AS (
    SELECT * FROM (SELECT line_id, file_name, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word
                   FROM text_lines) WHERE word <> ''
), per_line AS (
    SELECT l.line_id, count(w.word) AS n_tok
    FROM text_lines l LEFT JOIN words w ON w.line_id = l.line_id GROUP BY l.line_id
)
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT count(*) FROM per_line WHERE n_tok = 0) AS n_blank,
       (SELECT count(*) FROM words) AS n_tokens,
       (SELECT count(DISTINCT word) FROM words) AS n_words,
       (SELECT count(DISTINCT file_name) FROM text_lines) AS n_files
