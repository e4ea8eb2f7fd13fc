"""DuckDB reference SQL for the corpus queries expressible in SQL, run against views named after the input tables."""

from string import ascii_lowercase, ascii_uppercase

from wattweave.llm.queries import URL_RULES

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id, translate(host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, path
    FROM (
        SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path'])) FROM pages
    )
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rule_host) DESC) = 1"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.9
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other_id, reached FROM reach JOIN links USING (vec_id) WHERE reached < other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, component_id = vec_id AS kept
FROM reach GROUP BY vec_id"""
