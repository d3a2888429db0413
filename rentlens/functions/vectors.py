"""Column expressions for vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_max, array_min, lit, sqrt, when


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check that a vector has a nonzero element, as cosine similarity requires. Returns null for a null vector."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine_distance(similarity: Column) -> Column:
    """Return `1 - similarity`, clamped to [0, 1]."""
    return when(similarity > 1, 0.0).when(similarity < 0, 1.0).otherwise(1 - similarity)
