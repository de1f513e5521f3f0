WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_inner_product(asked.vector, other.vector) AS score
    FROM usable AS asked
    JOIN usable AS other ON len(asked.vector) = len(other.vector) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
