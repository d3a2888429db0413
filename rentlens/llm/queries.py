"""Predefined corpus queries. Each takes a directory containing the input tables it needs.

The input tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    try_sum,
    zeroifnull,
)

from rentlens.llm import spans
from rentlens.llm.decontamination import find_contamination
from rentlens.llm.exact import ExactDeduplicator
from rentlens.llm.extraction import fit_extractor, build_weak_labels
from rentlens.llm.frames import held_out, materialise, with_group_aggregates
from rentlens.llm.language_model import fit_language_model
from rentlens.llm.licenses import scan_licenses
from rentlens.llm.packing import pack_documents
from rentlens.llm.quality import fit_quality_model
from rentlens.llm.quantization import fit_quantizer
from rentlens.llm.repeats import remove_repeats
from rentlens.llm.simhash import find_near_duplicate_groups
from rentlens.llm.toxicity import fit_toxicity
from rentlens.sources.tables import get_input_path, read_input_table

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
GOOD_FROM = 0.3


def _load_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_input_table(spark, tables, "documents").select("doc_id", "text")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the number of words covered by benchmark 10-grams and a summary of the matching items."""
    contamination_df = find_contamination(
        _load_documents(spark, tables), read_input_table(spark, tables, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        spans.total_length(col("hit_words")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 2 (severe), and whether it is rejected."""
    docs = _load_documents(spark, tables)
    return (
        fit_toxicity(docs, read_input_table(spark, tables, "labels"))
        .score(docs)
        .drop("text")
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    groups_df = find_near_duplicate_groups(_load_documents(spark, tables))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens, with a CRC-32 of each chunk's `token_ids`.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    chunks_df = pack_documents(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    placement_cols = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
    ]
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *placement_cols,
        "token_ids"
    )


def packing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document chunk's training sequence and offset, and the step and rank it is assigned to."""
    return build_training_chunks(_load_documents(spark, tables)).drop("token_ids")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels are held out for evaluation."""
    docs = _load_documents(spark, tables)
    model = fit_quality_model(
        docs, read_input_table(spark, tables, "labels").filter(~held_out(5))
    )
    predicted = (col("score") >= GOOD_FROM).cast("int")
    return model.score(docs).select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the retained id and size of its exact-duplicate group, ignoring whitespace."""
    decisions_df = ExactDeduplicator.run_over(
        spark, get_input_path(tables, "documents")
    ).decisions()
    return decisions_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, how much is removed as 50-byte repeats of earlier documents, and a digest of the rest."""
    return remove_repeats(_load_documents(spark, tables)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        spans.total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under n-gram and unigram models trained on 90% of the corpus."""
    docs = _load_documents(spark, tables)
    model = fit_language_model(docs.filter(~held_out(10)))
    train_tokens = lit(model.train_tokens).cast("long")
    scores_df = model.score(docs).withColumns(
        {"held_out": held_out(10), "train_tokens": train_tokens}
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the known licence that matches its full text or is declared on one of its lines."""
    return scan_licenses(_load_documents(spark, tables))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each web page's article as plain text, using a model trained on pages with explicit article markup."""
    pages = read_input_table(spark, tables, "pages")
    extracted_df = fit_extractor(build_weak_labels(pages)).extract(pages)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's 8-byte product quantisation code, its squared error and the total error for its label."""
    vectors = read_input_table(spark, tables, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    quantizer = fit_quantizer(vectors)
    # Wrap the label in a struct so that a null label is treated like any other key.
    codes_df = materialise(
        quantizer.encode(vectors).select(
            "vec_id", "code", "error", struct("label").alias("key")
        ),
        "codes",
    )
    return with_group_aggregates(
        codes_df, ["key"], [try_sum("error").alias("label_error")], ["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(quantizer.sha256()).alias("codebooks_sha256"),
    )
