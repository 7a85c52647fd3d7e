WITH RECURSIVE kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS draw
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), cells AS (
    SELECT vec_id, draw, i, floor(64 * embedding[i + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(64)) AS i FROM kept)
), centroids(pass, cluster, i, y) AS (
    SELECT 0, draw, i, x FROM cells WHERE draw < 16
    UNION ALL
    SELECT pass + 1, cluster, i, coalesce(mean, y)
    FROM centroids LEFT JOIN (
        SELECT cluster, i, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN (
            SELECT vec_id, min([distance, cluster])[2] AS cluster
            FROM (SELECT vec_id, cluster, sum((x - y) * (x - y))::BIGINT AS distance
                  FROM cells JOIN centroids USING (i) GROUP BY ALL)
            GROUP BY ALL
        ) USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, i)
    WHERE pass < 3
), chosen AS (
    SELECT vec_id, min([distance, cluster])[2] AS cluster, min(distance) AS distance
    FROM (SELECT vec_id, cluster, sum((x - y) * (x - y))::BIGINT AS distance
          FROM cells JOIN centroids USING (i) WHERE pass = 3 GROUP BY ALL)
    GROUP BY vec_id
), digests AS (
    SELECT cluster, sha256(string_agg(y::VARCHAR, ',' ORDER BY i)) AS centroid_sha256
    FROM centroids
    WHERE pass = 3
    GROUP BY cluster
)
SELECT vec_id, cluster::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM chosen JOIN digests USING (cluster)
