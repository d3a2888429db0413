"""Group rare spelling variants under more frequent words at edit distance 1.

The vocabulary forms a frequency-vector trie that is too large for one machine. Spark splits it into small subtrees,
packs them in order into blocks of similar size, and broadcasts only the top of the trie. Each word searches the top
levels, is shuffled once to every block reachable within its edit budget, and continues the search there.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    zeroifnull,
)

from rentlens.llm.arrays import run_start_mask
from rentlens.llm.frames import salted_join
from rentlens.llm.frequency_trie import LETTER_GROUPS, Lexicon, EncodedWords, Trie
from rentlens.operators.lookups import collect_bounded
from rentlens.operators.matrices import to_list_array
from rentlens.session import broadcast_object
from rentlens.sources.scratch import TempTable

MIN_LENGTH, MIN_COUNT, FORM_RATIO = 6, 5, 5
BLOCK_WORDS = 200_000
# Limits the size of the broadcast top-level trie. Sufficient for billions of distinct words.
MAX_SUBTREES = 1_000_000

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_BLOCK_WORDS = 4096
_BLOCKS_PER_CORE = 4
_SUBTREES_PER_BLOCK = 2
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` Latin-1 letters, lowercasing A-Z.

    Texts are never truncated, null and empty texts produce no rows, and duplicate rows are not removed.
    """
    matches = regexp_extract_all("text", lit(f"{_LETTER_PATTERN}{{{min_length},}}+"), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn(
        "word", translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _split_into_subtrees(
    vocabulary: DataFrame, max_subtree_words: int
) -> list[tuple[list[int], int]]:
    """Return the path and word count of each topmost node that is a leaf or has at most `max_subtree_words` words."""

    @arrow_udf("array<long>")
    def compute_frequency_vectors(words: pa.Array) -> pa.Array:
        return to_list_array(EncodedWords(words).frequency_vectors())

    leaves = TempTable(
        vocabulary.groupBy(compute_frequency_vectors("word").alias("counts")).count(),
        "trie-leaves",
    )
    subtrees, oversized_paths = [], None
    for depth in range(1, LETTER_GROUPS + 1):
        pending = leaves.rows
        if oversized_paths:
            parents = vocabulary.sparkSession.createDataFrame(
                pa.table({"parent": oversized_paths})
            )
            pending = pending.join(
                broadcast(parents),
                F.slice("counts", 1, depth - 1) == col("parent"),
                "left_semi",
            )
        node_sizes = pending.groupBy(F.slice("counts", 1, depth)).sum("count")
        nodes = collect_bounded(
            node_sizes,
            MAX_SUBTREES - len(subtrees),
            "further subtrees; raise block_words",
        )
        oversized_paths = [
            path
            for path, size in nodes
            if size > max_subtree_words and depth < LETTER_GROUPS
        ]
        subtrees += [
            (path, size)
            for path, size in nodes
            if size <= max_subtree_words or depth == LETTER_GROUPS
        ]
        if not oversized_paths:
            break
    leaves.discard()
    return sorted(subtrees)


def _assign_subtrees_to_blocks(
    subtree_sizes: list[int], block_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first block and block count of each subtree. Only an oversized leaf spans multiple blocks."""
    first_blocks = []
    block_counts = []
    used_words = math.inf
    for size in subtree_sizes:
        starts_new_block = used_words + size > block_words
        first_blocks.append(
            first_blocks[-1] + starts_new_block * block_counts[-1]
            if first_blocks
            else 0
        )
        block_counts.append(math.ceil(size / block_words))
        used_words = size if starts_new_block else used_words + size
    return np.array(first_blocks, np.int64), np.array(block_counts, np.int64)


def _route_words_to_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Replicate each word to every block reachable within its edit budget, with one partition per block.

    `resident` marks the block that indexes the word. An oversized leaf is hash-partitioned across several blocks, and
    words that query it are sent to all of them.
    """
    subtrees = _split_into_subtrees(vocabulary, block_words // _SUBTREES_PER_BLOCK)
    paths = np.array(
        [path + [0] * (LETTER_GROUPS - len(path)) for path, _ in subtrees], np.int64
    )
    top_trie = Trie(paths, np.array([len(path) for path, _ in subtrees], np.int64))
    block_layout = _assign_subtrees_to_blocks(
        [size for _, size in subtrees], block_words
    )
    routing_broadcast = broadcast_object(
        vocabulary.sparkSession.sparkContext, (top_trie, *block_layout)
    )

    def route_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first_blocks, block_counts = routing_broadcast.value
        for batch in batches:
            word_idx, subtree_idx, is_own_subtree = trie.search(
                EncodedWords(batch["word"]).frequency_vectors()
            )
            order = np.lexsort((~is_own_subtree, first_blocks[subtree_idx], word_idx))
            unique_idx = order[
                run_start_mask(word_idx[order], first_blocks[subtree_idx[order]])
            ]
            columns = [
                *batch.take(word_idx[unique_idx]).columns,
                first_blocks[subtree_idx[unique_idx]],
                block_counts[subtree_idx[unique_idx]],
                is_own_subtree[unique_idx],
            ]
            yield pa.record_batch(columns, ["word", "n", "first", "span", "at_home"])

    routed = vocabulary.mapInArrow(
        route_words, "word string, n long, first long, span long, at_home boolean"
    )
    replicated = routed.withColumn(
        "part", explode(sequence(lit(0), col("span") - 1))
    ).selectExpr(
        "word",
        "n",
        "at_home AND part = pmod(xxhash64(word), span) AS resident",
        "int(first + part) AS block",
    )
    return replicated.repartitionById(int(sum(block_layout).max(initial=1)), "block")


def _search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the `resident` words, which must come first, then query the index with all words, batch by batch."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["resident"].false_count:
            break
    if not buffered:
        return
    indexed_words = pa.concat_batches(
        [batch.filter(batch["resident"]) for batch in buffered]
    ).select(["word", "n"])
    lexicon = Lexicon(indexed_words["word"])
    for queries in (batch.select(["word", "n"]) for batch in chain(buffered, batches)):
        for query_idx, match_idx in lexicon.near(queries["word"]):
            columns = [
                *queries.take(query_idx).columns,
                *indexed_words.take(match_idx).columns,
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def find_one_edit_pairs(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each unordered pair (`word`, `other`) that differs by one inserted, deleted or substituted code point.

    `vocabulary` must have one row per non-null `word`. Its counts are passed through as `n` and `other_n`.
    """
    routed = _route_words_to_blocks(
        vocabulary.selectExpr("word", "bigint(n) AS n"), block_words
    )
    return routed.sortWithinPartitions(desc("resident")).mapInArrow(
        _search_block, _PAIR_SCHEMA
    )


def _resolve_roots(forms: DataFrame, max_chain_length: int) -> DataFrame:
    """Map each `word` that has a form to the `root` of its chain. Pointer jumping doubles the distance each pass."""
    pointers = TempTable(
        forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"),
        "spelling-roots",
    )
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        joined = salted_join(
            pointers.rows,
            pointers.rows.toDF("root", "further"),
            ["root"],
            ["word"],
            "left",
        )
        updated = joined.select("word", coalesce("further", "root").alias("root"))
        previous = pointers
        pointers = TempTable(updated, "spelling-roots")
        previous.discard()
    return pointers.rows


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map spelling variants to their canonical forms, given one row per occurrence of a `word`.

    Returns one row per word with at least `min_length` code points and `n` >= `min_count` occurrences. `n_near` counts
    the other such words at edit distance 1. The most frequent of them, with ties broken by code-point order, is the
    word's `form` if its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the end of
    the chain of forms, or the word itself if it has no form.

    Null words are dropped, word length is unbounded, and other columns are ignored. Empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError("The ratio must be above 1, or forms could lead in circles.")
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = TempTable(counts.filter(col("n") >= min_count), "vocabulary")
    num_words, max_count_ratio = vocabulary.rows.agg(
        count("*"), F.max("n") / F.min("n")
    ).first()
    min_blocks = (
        _BLOCKS_PER_CORE * occurrences.sparkSession.sparkContext.defaultParallelism
    )
    pairs = find_one_edit_pairs(
        vocabulary.rows,
        min(block_words, max(num_words // min_blocks, _MIN_BLOCK_WORDS)),
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, -other_n, other, other, -n, word) AS (word, rarity, other)"
    )
    neighbors = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), F.min(struct("rarity", "other")).alias("best")
    )
    form = when(-col("best.rarity") >= ratio * col("n"), col("best"))
    form_columns = {
        "n_near": zeroifnull("n_near"),
        "form": form["other"],
        "form_n": -form["rarity"],
    }
    forms = TempTable(
        vocabulary.rows.join(neighbors, "word", "left")
        .withColumns(form_columns)
        .drop("best"),
        "spellings",
    )
    vocabulary.discard()
    # Counts grow by a factor of at least `ratio` per step, which bounds the chain length.
    with_roots = forms.rows.join(
        _resolve_roots(
            forms.rows, math.floor(math.log(max_count_ratio or 1, ratio) + 1e-9)
        ),
        "word",
        "left",
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
