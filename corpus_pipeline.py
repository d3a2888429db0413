"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the output of the previous stage and the directory containing the `documents`, `labels` and
`benchmark` tables. The first four stages only filter rows and preserve all columns, including unknown ones. Null
text is treated as empty, one of any identical rows is retained, and empty input produces empty output. Text is
never truncated. Exact deduplication keeps the longest text; ties and near-duplicates resolve to the lowest `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.decontamination import drop_contaminated
from rentlens.llm.exact import drop_exact_duplicates
from rentlens.llm.queries import build_training_chunks
from rentlens.llm.simhash import drop_near_duplicates
from rentlens.llm.toxicity import fit_toxicity
from rentlens.sources.scratch import TempTable
from rentlens.sources.tables import read_input_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it rejects."""
    model = fit_toxicity(
        read_input_table(spark, sf_dir, "documents"),
        read_input_table(spark, sf_dir, "labels"),
    )
    return model.drop_rejected(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_input_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into chunks that pack into full training sequences."""
    return build_training_chunks(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_input_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = TempTable(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs
