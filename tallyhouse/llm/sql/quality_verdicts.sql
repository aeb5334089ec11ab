WITH parts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT n, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY n ORDER BY place)
), repeats AS (
    SELECT n, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY n
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 50, 'length', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(50 * len([word FOR word IN words IF list_contains(string_split(
                'the of and to a in is that it for was on are as with be by this have '
                || 'der die und den von zu das mit sich des auf für ist im dem nicht ein eine '
                || 'le la de et les en un une du que qui est pour dans par sur pas '
                || 'el y los se del las por con no una su para es al', ' '), lower(word))]) < n_words,
                'stop_words', NULL),
            if(5 * n_dup_lines > 2 * len(lines), 'repeated_lines', NULL),
            if(10 * len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]')])
                > 9 * len(lines), 'bullet_lines', NULL),
            if(10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')])
                > 3 * len(lines), 'ellipsis_lines', NULL)
        ) AS broken_rules
    FROM parts LEFT JOIN repeats USING (n)
)
SELECT * EXCLUDE (broken_rules), broken_rules = '' AS kept, broken_rules FROM counted
