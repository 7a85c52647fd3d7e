WITH RECURSIVE kept AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS arrival
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), cells AS (
    SELECT vec_id, arrival, i // (len(embedding) // 8) AS part, i,
           floor(4096 * embedding[i + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS i FROM kept)
), books(pass, part, entry, i, y) AS (
    SELECT 0, part, arrival, i, x FROM cells WHERE arrival < 16
    UNION ALL
    SELECT pass + 1, part, entry, i, coalesce(mean, y)
    FROM books LEFT JOIN (
        SELECT entry, i, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN (
            SELECT vec_id, part, min([distance, entry])[2] AS entry
            FROM (SELECT vec_id, part, entry, sum((x - y) * (x - y))::BIGINT AS distance
                  FROM cells JOIN books USING (part, i) GROUP BY ALL)
            GROUP BY ALL
        ) USING (vec_id, part)
        GROUP BY ALL
    ) USING (entry, i)
    WHERE pass < 6
), chosen AS (
    SELECT vec_id, part, min([distance, entry]) AS best
    FROM (SELECT vec_id, part, entry, sum((x - y) * (x - y))::BIGINT AS distance
          FROM cells JOIN books USING (part, i) WHERE pass = 6 GROUP BY ALL)
    GROUP BY ALL
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', best[2]), '' ORDER BY part) AS code,
           sum(best[1])::BIGINT AS error
    FROM chosen
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, i))
        FROM books WHERE pass = 6) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
