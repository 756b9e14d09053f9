"""DuckDB reference queries that compute the expected report results on small corpora."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
    SELECT doc_id, item_id::VARCHAR AS item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT doc_id, item, len(words) AS size, place, words[place:place + 9] AS ahead
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM split)
), hits AS (
    SELECT d.doc_id, i.item, unnest(range(d.place, d.place + len(i.ahead))) AS place
    FROM places AS d JOIN places AS i ON d.ahead[1] = i.ahead[1]
    WHERE d.doc_id IS NOT NULL AND i.item IS NOT NULL AND len(i.ahead) = least(i.size, 10)
        AND d.ahead[1:len(i.ahead)] = i.ahead
)
SELECT
    doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step) WHERE len(filter_order) = 5
), split AS (
    SELECT
        doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part,
        if(len(words) < 50, 'A', '') || if(100 * list_unique(words) < 65 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * len(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), applied AS (
    SELECT
        *, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, steps
), counted AS (
    SELECT
        part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT
        doc_id, coalesce(text, '') AS body, sha256('42:' || doc_id) AS digest,
        regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        len(units) AS n,
        ('0x' || digest[1:8])::BIGINT % (n + 1) AS one,
        ('0x' || digest[9:16])::BIGINT % (n + 1) AS two
    FROM documents
), cut AS (
    SELECT
        *,
        CASE
            WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
            WHEN ('0x' || digest[17:24])::BIGINT % 100 >= 50 THEN 'plain'
            WHEN ('0x' || digest[25:32])::BIGINT % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form,
        coalesce(array_to_string(units[1:least(one, two)], ''), '') AS head,
        coalesce(array_to_string(units[least(one, two) + 1:greatest(one, two)], ''), '') AS middle,
        body[len(head) + len(middle) + 1:] AS tail
    FROM drawn
)
SELECT
    doc_id, n, form,
    if(form = 'plain', NULL, len(head)) AS prefix_chars,
    if(form = 'plain', NULL, len(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE body
    END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id, len(members) AS size, unnest(members) AS shingle
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS members
        FROM split WHERE len(words) > 0
    )
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT
    doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
