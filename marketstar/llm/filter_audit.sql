WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failures AS (
  SELECT part, doc_id, MAP {
    'A': len(words) < 200,
    'B': 100 * len(list_distinct(words)) < 50 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': min(doc_id) OVER (PARTITION BY text) < doc_id
  } AS fails
  FROM words
), documents_with_labels AS (
  SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         list_filter(['A', 'B', 'C', 'D', 'E'], lambda f: fails[f]) AS failed
  FROM failures LEFT JOIN labels USING (doc_id)
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
  SELECT [a.f, b.f, c.f, d.f, e.f] AS filters
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT filters, step, filters[step] AS filter, filters[1:step - 1] AS earlier
  FROM orders, range(1, 6) t(step)
), sets AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM documents_with_labels GROUP BY part, failed
), counts AS (
  SELECT part, array_to_string(filters, '') AS filter_order, step::INTEGER AS step, filter,
         sum(CASE WHEN NOT list_has_any(failed, earlier) AND NOT list_contains(failed, filter) THEN n ELSE 0 END)::BIGINT AS kept,
         sum(CASE WHEN NOT list_has_any(failed, earlier) AND list_contains(failed, filter) THEN n ELSE 0 END)::BIGINT AS removed,
         sum(CASE WHEN list_has_any(failed, earlier) AND list_contains(failed, filter) THEN n ELSE 0 END)::BIGINT AS redundant,
         sum(CASE WHEN failed = [filter] THEN n ELSE 0 END)::BIGINT AS unique_fails,
         sum(CASE WHEN NOT list_has_any(failed, earlier) AND list_contains(failed, filter) THEN good ELSE 0 END)::BIGINT AS good_lost,
         sum(CASE WHEN NOT list_has_any(failed, earlier) AND list_contains(failed, filter) THEN toxic ELSE 0 END)::BIGINT AS toxic_lost
  FROM sets, steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley
FROM counts
