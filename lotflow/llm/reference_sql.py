"""DuckDB SQL that states what corpus queries return, to test them with."""

FILTER_ORDERS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), checked AS (
    SELECT t.doc_id, part,
           len(words) < 50 AS a,
           100 * len(list_distinct(words)) < 65 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d,
           coalesce(t.doc_id > min(t.doc_id) OVER (PARTITION BY text), false) AS e,
           coalesce(l.quality = 1, false) AS good,
           coalesce(l.toxic = 1, false) AS toxic
    FROM texts t LEFT JOIN (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id) l USING (doc_id)
), failures AS (
    SELECT *, [x[2] FOR x IN [[a, 'A'], [b, 'B'], [c, 'C'], [d, 'D'], [e, 'E']] IF x[1] = 'true'] AS failed
    FROM (SELECT doc_id, part, good, toxic, a::VARCHAR AS a, b::VARCHAR AS b, c::VARCHAR AS c, d::VARCHAR AS d, e::VARCHAR AS e FROM checked)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT p.x || q.x || r.x || s.x || t.x AS filter_order
    FROM letters p, letters q, letters r, letters s, letters t
    WHERE len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5
), steps AS (
    SELECT filter_order, step::INTEGER AS step, substr(filter_order, step, 1) AS own, string_split(substr(filter_order, 1, step - 1), '') AS before
    FROM orders, range(1, 6) AS r(step)
), counted AS (
    SELECT part, filter_order, step, own,
           count(*) FILTER (NOT list_contains(failed, own) AND NOT list_has_any(failed, before)) AS kept,
           count(*) FILTER (list_contains(failed, own) AND NOT list_has_any(failed, before)) AS removed,
           count(*) FILTER (list_contains(failed, own) AND list_has_any(failed, before)) AS redundant,
           count(*) FILTER (failed = [own]) AS unique_fails,
           count(*) FILTER (good AND list_contains(failed, own) AND NOT list_has_any(failed, before)) AS good_lost,
           count(*) FILTER (toxic AND list_contains(failed, own) AND NOT list_has_any(failed, before)) AS toxic_lost
    FROM failures, steps
    GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
"""
