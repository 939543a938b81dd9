WITH components AS (
    SELECT vec_id, unnest([CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding]) AS component,
        generate_subscripts(embedding, 1) AS place
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        CAST(sum(query.component * candidate.component) AS BIGINT) AS score
    FROM components AS query JOIN components AS candidate USING (place)
    WHERE query.vec_id % 100 = 0 AND candidate.vec_id != query.vec_id
    GROUP BY ALL)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
