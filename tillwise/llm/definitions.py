"""Reference implementations of the corpus queries in DuckDB SQL, used as test oracles."""

EXACT_DUPLICATES = """
    SELECT doc_id,
           max(doc_id) OVER equal AS keep_id,
           count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[start:start + 3], ' ')
            FOR start IN range(1, if(len(words) = 0, 1, greatest(len(words) - 2, 2)))
        ]) AS shingles
        FROM worded
    ), members AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON reached = one
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets
    JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id,
           score
    FROM scored
    QUALIFY rank <= 20
"""
