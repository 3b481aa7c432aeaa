"""DuckDB reference SQL for the :mod:`recoloom.queries.collaborative` queries that need no trained model."""

from recoloom.queries.common_sql import COMPLETE_INTERACTIONS

DENSE_ID_INDEX = f"""
SELECT entity, entity_id, row_number() OVER (PARTITION BY entity ORDER BY entity_id) - 1 AS idx
FROM (
    SELECT 'user' AS entity, user_id AS entity_id FROM {COMPLETE_INTERACTIONS}
    UNION
    SELECT 'product', product_id FROM {COMPLETE_INTERACTIONS}
)
"""

STORED_VECTOR_NEIGHBORS = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), scored AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id,
           coalesce(
               list_dot_product(a.vector, b.vector)
                   / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0),
               0
           ) AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
SELECT vec_id,
       CAST(row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbor_id) AS INT) AS sim_rank,
       neighbor_id, score
FROM scored QUALIFY sim_rank <= 10
"""
