"""Product quantisation of embeddings to one byte per subvector, using only integer arithmetic.

Each subspace has a codebook, fitted to all vectors with k-means. Tasks find the nearest centroids with a GNAT index
over the codebook and emit only one partial sum per centroid, so vectors are never shuffled. Integer sums are
order-independent, which makes codes and codebooks deterministic across clusters and task retries.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from rentlens.llm.arrays import to_binary_array, flatten_bytes
from rentlens.llm.frames import unique_column_name
from rentlens.llm.gnat import Gnat
from rentlens.operators.matrices import apply_to_non_null, to_list_array
from rentlens.sources.tables import read_json_document, write_json_document

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose embedding is non-null and contains only finite values. Spark orders NaN above infinity."""
    return vectors.filter(
        forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def _to_integer_subvectors(
    vectors: pa.Array, parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Convert vectors to fixed-point subvectors, indexed by subspace, row and dimension."""
    padded = np.zeros((len(vectors), parts * subvector_dim))
    padded[
        np.arange(parts * subvector_dim) < vectors.value_lengths().to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    clip_limit = math.isqrt((2**63 - 2) // (parts * subvector_dim)) // 2 // scale
    fixed_point = np.floor(np.clip(padded, -clip_limit, clip_limit) * scale).astype(
        np.int64
    )
    return np.ascontiguousarray(
        fixed_point.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1)
    )


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser with integer `codebooks`, indexed by subspace, centroid and dimension.

    A vector component x is represented in fixed point as floor(`scale` * x).
    """

    codebooks: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a digest of the codebooks, used to match stored codes to the quantiser that produced them."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to `path`. Stored codes cannot be decoded without them."""
        metadata = {"shape": self.codebooks.shape, "scale": self.scale}
        write_json_document(
            spark, path, {**metadata, "components": self.codebooks.ravel().tolist()}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sha256: str | None = None
    ) -> "ProductQuantizer":
        """Load the quantiser last saved at `path`. Pass the `sha256` stored with the codes to verify that it matches."""
        saved = read_json_document(spark, path)
        quantizer = cls(
            np.array(saved["components"], np.int64).reshape(saved["shape"]),
            saved["scale"],
        )
        if sha256 not in (None, quantizer.sha256()):
            raise ValueError(
                f"The codebooks at {path} are not those that made these codes."
            )
        return quantizer

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each `embedding`'s `code` (one byte per subvector) and its squared `error` in fixed-point units.

        Existing columns with these names are replaced. Ties resolve to the lower centroid index. Rows whose vector
        is null or contains a null or non-finite value are dropped. All other rows are encoded independently, so
        duplicates are preserved.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, centroid_ids, errors in self._assignments(batches):
                offsets = np.arange(len(errors) + 1) * len(centroid_ids)
                codes = to_binary_array(
                    centroid_ids.T.astype(np.uint8).ravel(), offsets
                ).cast(pa.binary())
                yield pa.StructArray.from_arrays([codes, errors], ["code", "error"])

        result_col = unique_column_name(vectors, "result")
        encode_udf = arrow_udf(encode_batches, "code binary, error long")
        encoded_df = _filter_valid_vectors(vectors).withColumn(
            result_col, encode_udf.asNondeterministic()("embedding")
        )
        return encoded_df.withColumns(
            {name: col(result_col)[name] for name in ("code", "error")}
        ).drop(result_col)

    def decode(self, df: DataFrame, output_col: str = "embedding") -> DataFrame:
        """Add the vector reconstructed from each `code`, or null for a null code. Incompatible codes raise an error."""
        centroids = ((self.codebooks + 0.5) / self.scale).astype(np.float32)

        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            centroid_ids = flatten_bytes(codes)[0]
            lengths = pc.binary_length(codes).to_numpy()
            if (lengths != len(centroids)).any() or (
                centroid_ids >= centroids.shape[1]
            ).any():
                raise ValueError("These codes were made with other codebooks.")
            centroid_ids = centroid_ids.reshape(len(codes), len(centroids))
            return to_list_array(
                centroids[np.arange(len(centroids)), centroid_ids].reshape(
                    len(codes), -1
                )
            )

        @arrow_udf("array<float>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            return apply_to_non_null(codes, reconstruct_vectors, pa.list_(pa.float32()))

        return df.withColumn(output_col, decode_udf("code"))

    def refined(self, vectors: DataFrame) -> "ProductQuantizer":
        """Return the quantiser after one k-means iteration.

        Each centroid moves to the mean of its assigned subvectors, rounded down. Unused centroids are unchanged.
        """
        parts, entries, subvector_dim = self.codebooks.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, entries, subvector_dim + 1), np.int64)
            for subvectors, centroid_ids, _ in self._assignments(
                batch["embedding"] for batch in batches
            ):
                subvectors_with_count = np.concatenate(
                    [subvectors, np.ones_like(subvectors[..., :1])], axis=2
                )
                np.add.at(
                    sums,
                    (np.arange(parts)[:, None], centroid_ids),
                    subvectors_with_count,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        partial_sums_df = (
            _filter_valid_vectors(vectors)
            .select("embedding")
            .mapInArrow(compute_partial_sums, "cell long, total long")
        )
        totals = np.zeros((parts, entries, subvector_dim + 1), object)
        for cell, total in (
            partial_sums_df.groupBy("cell")
            .agg(F.sum(col("total").cast("decimal(28)")))
            .collect()
        ):
            totals.flat[cell] = int(total)
        counts = totals[..., -1:]
        means = (totals[..., :-1] // np.maximum(counts, 1)).astype(np.int64)
        return replace(self, codebooks=np.where(counts > 0, means, self.codebooks))

    def _assignments(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per batch, the subvectors, their nearest centroid indices and each vector's squared error."""
        parts, entries, subvector_dim = self.codebooks.shape
        trees = [Gnat.of(codebook) for codebook in self.codebooks if entries]
        for vectors in batches:
            if (
                not trees
                or vectors.value_lengths().to_numpy().max(initial=0)
                > parts * subvector_dim
            ):
                raise ValueError(
                    "The quantiser was fitted on shorter vectors than these, or on none."
                )
            subvectors = _to_integer_subvectors(
                vectors, parts, subvector_dim, self.scale
            )
            results = [
                tree.nearest(queries)
                for tree, queries in zip(trees, subvectors, strict=True)
            ]
            yield subvectors, np.stack([result.entries for result in results]), sum(
                result.squared_distances for result in results
            )


def fit_quantizer(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> ProductQuantizer:
    """Fit codebooks of `entries` centroids (at most 256) to all `vec_id` and `embedding` rows that `encode` accepts.

    Centroids are initialised from the vectors with the smallest ids. Null ids sort last, ties are broken by
    embedding, and duplicate rows each count. With fewer vectors than `entries`, there is one centroid per vector
    (none for empty input). Vectors are zero-padded to the longest length, rounded up to a multiple of `parts`.
    Components are clipped so that squared distances cannot overflow 64 bits; the limit is about 46,000 for 64
    dimensions at the default scale.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A codebook has 1 to 256 entries, so that a part takes one byte."
        )
    valid_df = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    subvector_dim = math.ceil(
        (valid_df.agg(F.max(size("embedding"))).first()[0] or 1) / parts
    )
    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    )
    seed_vectors = pa.array(
        [row.embedding for row in seed_rows], pa.list_(pa.float64())
    )
    quantizer = ProductQuantizer(
        _to_integer_subvectors(seed_vectors, parts, subvector_dim, scale), scale
    )
    for _ in range(rounds if seed_rows else 0):
        quantizer = quantizer.refined(vectors)
    return quantizer
