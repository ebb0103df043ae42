WITH pages AS (
    SELECT min(doc_id) AS page, source, text FROM documents GROUP BY source, text
), parted AS (
    SELECT page, source, count(*) OVER (PARTITION BY source) AS site_pages,
        string_split(nullif(text, ''), chr(10)) AS parts
    FROM pages
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT page, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM parted)
), ends AS (
    SELECT page, number, site_pages, chars, count(DISTINCT page) OVER (PARTITION BY source, line_end) AS n_pages
    FROM (SELECT *, length(bare) AS chars, unnest([left(bare, 24), right(bare, 24)]) AS line_end FROM lines)
    WHERE chars > 0
), copies AS (
    SELECT page, 100 * sum(CASE WHEN shared THEN chars ELSE 0 END) >= 80 * sum(chars) AS is_copy
    FROM (
        SELECT page, chars, bool_or(n_pages >= 5 AND 100 * n_pages > site_pages) AS shared
        FROM ends GROUP BY page, number, chars
    )
    GROUP BY page
), judged AS (
    SELECT *, count(DISTINCT CASE WHEN NOT is_copy THEN page END) OVER same_line
        + max(is_copy::INT) OVER same_line AS n_pages
    FROM lines LEFT JOIN copies USING (page)
    WINDOW same_line AS (PARTITION BY source, bare)
), marked AS (
    SELECT page, line, number, bare <> '' AND n_pages >= 5 AND 100 * n_pages > site_pages AS dropped FROM judged
), cleaned AS (
    SELECT source, pages.text, count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        CASE WHEN pages.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '') END AS kept
    FROM pages LEFT JOIN marked USING (page)
    GROUP BY source, pages.text
)
SELECT doc_id, n_lines, n_dropped, kept AS text
FROM documents JOIN cleaned
    ON documents.source IS NOT DISTINCT FROM cleaned.source AND documents.text IS NOT DISTINCT FROM cleaned.text
