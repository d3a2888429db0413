"""Brute-force DuckDB SQL equivalents of the `neighbours` queries, suitable only for small tables."""

from rentlens.plans.market_sql import boxplot_stats_sql

_NUMBERED_VECTORS = """(
    SELECT row_id, embedding::DOUBLE[384] AS vector, row_number() OVER (ORDER BY row_id) - 1 AS position,
           count(*) OVER () AS n
    FROM description_vectors WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0
)"""

COSINES = f"""(
    SELECT a.row_id, b.row_id AS other_id, a.position, b.position AS other_position, n,
           array_cosine_similarity(a.vector, b.vector) AS similarity
    FROM {_NUMBERED_VECTORS} AS a JOIN {_NUMBERED_VECTORS} AS b USING (n)
)"""

_RANKED_NEIGHBOURS = f"""(
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY round(similarity, 12) DESC, other_id)::INTEGER AS place
    FROM {COSINES} WHERE row_id <> other_id QUALIFY place <= 10
)"""

VECTOR_NORM_STATS = """
    SELECT count(length) AS vectors, count(*) - count(length) AS null_vectors,
           count(*) FILTER (length = 0) AS zero_vectors, avg(length) AS mean_length, var_pop(length) AS variance_length
    FROM (SELECT sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS length FROM description_vectors)
"""

SIMILARITY_MOMENTS = f"""
    SELECT count(DISTINCT row_id) AS vectors, avg(similarity) AS mean_similarity,
           stddev_pop(similarity) AS std_similarity
    FROM {COSINES}
"""

SIMILAR_DESCRIPTION_PAIRS = f"""
    SELECT row_id AS row_id_a, other_id AS row_id_b, round(pairs.similarity, 9) AS similarity,
           round(greatest(1 - pairs.similarity, 0), 9) AS distance
    FROM {COSINES} AS pairs WHERE row_id < other_id AND pairs.similarity > 0.75
"""

SIMILAR_DESCRIPTION_GROUPS = f"""
    WITH sizes AS (SELECT min(row_id) AS leader, count(*) AS members FROM description_vectors GROUP BY embedding)
    SELECT row_id AS group_a, other_id AS group_b, a.members AS rows_a, b.members AS rows_b,
           round(pairs.similarity, 9) AS similarity
    FROM {COSINES} AS pairs JOIN sizes AS a ON a.leader = row_id JOIN sizes AS b ON b.leader = other_id
    WHERE pairs.similarity > 0.75 AND (row_id < other_id OR (row_id = other_id AND a.members > 1))
"""

NEIGHBOUR_COUNTS = f"""
    SELECT row_id, count(*) FILTER (similarity > 0.6) AS above_60, count(*) FILTER (similarity > 0.65) AS above_65,
           count(*) FILTER (similarity > 0.7) AS above_70, count(*) FILTER (similarity > 0.75) AS above_75
    FROM {COSINES} GROUP BY row_id
"""

NEIGHBOUR_COUNT_BOXPLOTS = f"""
    WITH counts AS MATERIALIZED (
        SELECT unnest([60, 65, 70, 75]) AS threshold_percent, unnest([above_60, above_65, above_70, above_75]) AS value
        FROM ({NEIGHBOUR_COUNTS})
    )
    SELECT threshold_percent, mean, q1, median, q3, whisker_low, whisker_high, maximum,
           coalesce(outliers_low + outliers_high, 0) AS outliers
    FROM (SELECT unnest([60, 65, 70, 75]) AS threshold_percent)
    LEFT JOIN ({boxplot_stats_sql("counts", "threshold_percent")}) USING (threshold_percent)
"""

NEAREST_DESCRIPTIONS = f"SELECT row_id, place, other_id AS neighbour_row_id, similarity FROM {_RANKED_NEIGHBOURS}"

SIMILAR_TO_LISTING = f"""
    SELECT matches.row_id AS probe_row_id, place, other_id AS row_id, similarity, description
    FROM {_RANKED_NEIGHBOURS} AS matches LEFT JOIN past_listings ON past_listings.row_id = other_id
    WHERE position IN (662 % n, 21795 % n)
"""

STRIDED_SIMILARITY_SAMPLE = f"""
    SELECT position AS index_a, other_position AS index_b, row_id AS row_id_a, other_id AS row_id_b,
           round(similarity, 9) AS similarity
    FROM (SELECT *, greatest(10, ceil(n / 2000)::BIGINT) AS stride FROM {COSINES})
    WHERE position % stride = 0 AND other_position % stride = 0 AND position <= other_position
"""

FARTHEST_DESCRIPTIONS = f"""
    SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY round(similarity, 12), other_id)::INTEGER AS place,
           other_id AS other_row_id, round(1 - similarity, 9) AS distance
    FROM {COSINES} WHERE row_id <> other_id QUALIFY place <= 10
"""
