"""Detect licences by the digest of their canonical form, based on the SPDX matching guidelines.

Documents and catalogue texts go through the same normalisation and are then hash-joined on their digests. There is
no fuzzy matching, because changing a single word produces a different licence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from rentlens.llm.license_texts import ALL_RIGHTS_RESERVED_ID, iter_license_texts
from rentlens.operators.lookups import prepare_lookup_side, create_local_table

# Maps variant spellings found in licences to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "percent": "per cent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol, year or placeholder, so that a wrapped sentence starting with "copyright" does not match.
_LINE_PREFIX = r"^[^\p{L}\p{N}©(\n]*+"
_COPYRIGHT_MARKER = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4})"
_TERMS_START = r"permission\W+(?:is\W+hereby|to\W+use)|redistribution\W+and\W+use"
_COPYRIGHT_LINE = rf"{_COPYRIGHT_MARKER}.*?(?={_TERMS_START}|$)(?:\n{_LINE_PREFIX}all rights reserved[^\p{{L}}\n]*+$)?"
# Long licences embed the publisher's notice and template placeholders, which wrapping can move anywhere in a line.
_FSF_NOTICE = (
    r"[\d\W]++free\W+software\W+foundation(?s:.){0,200}?(?=everyone\W+is\W+permitted)"
)
_TEMPLATE_PLACEHOLDERS = r"(?:year|yyyy|19yy|19xx)\W+(?:name\W+of\W+(?:author|copyright\W+owner)|your\W+name)|__"
_LICENSE_OWN_NOTICE = (
    rf"copyright\W++(?:c\W++)?(?:{_FSF_NOTICE}|{_TEMPLATE_PLACEHOLDERS})"
)
_IGNORED_NOTICES = rf"(?dm){_LICENSE_OWN_NOTICE}|{_LINE_PREFIX}(?!{_LICENSE_OWN_NOTICE}){_COPYRIGHT_LINE}"
# Matches the phrases that name the copyright holder in short licences, after canonicalisation.
_COPYRIGHT_HOLDER = r"(neither the name of|software is provided by|in no event shall) .{1,100}? (nor the names|as is|be liable)"
_NON_WORD_CHARS = r"[^\p{L}\p{N}]+"


def canonicalise_lines(text: Column) -> Column:
    """Split a text into lowercase lines, removing copyright notices and punctuation and normalising spellings."""
    spelling_map = create_map(
        *[lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair]
    )

    def normalise_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    lowercased = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
    lines = split(regexp_replace(lowercased, _IGNORED_NOTICES, ""), "\n")
    words = transform(
        lines, lambda line: transform(split(line, _NON_WORD_CHARS), normalise_spelling)
    )
    normalised_lines = transform(words, lambda line: trim(array_join(line, " ")))
    return array_remove(normalised_lines, "")


def _join_canonical_lines(lines: Column) -> Column:
    """Join canonical lines into one string that is independent of line wrapping and the copyright holder's name."""
    return regexp_replace(array_join(lines, " "), _COPYRIGHT_HOLDER, "$1 $2")


def _sha256_digest(canonical: Column) -> Column:
    return unhex(sha2(canonical, 256))


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return `license_id`, `category` and `text` for the licences and notices in `license_texts`."""
    return create_local_table(
        spark, iter_license_texts(), "license_id string, category string, text string"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full text, and each of its lines, against `catalogue` (same schema as the built-in default).

    Returns `doc_id`, the text's `canonical_sha256`, all `licenses` found, and the `license_id`, `category` and
    `matched` unit ('text' or 'line') of the top-priority match. A full-text match ranks first, then lines in order,
    and a bare "All rights reserved" last. If catalogue entries share a digest, the smallest identifier is used.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with the same id (including
    null) and the same canonical text are deduplicated. Extra columns are ignored, and empty input gives empty output.
    """
    catalogue = (
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    canonical = catalogue.withColumn(
        "text", _join_canonical_lines(canonicalise_lines(col("text")))
    ).filter("text != ''")
    entry = F.min(struct("license_id", "category")).alias("entry")
    digest_lookup = canonical.groupBy(_sha256_digest(col("text")).alias("digest")).agg(
        entry
    )

    lines = docs.select("doc_id", canonicalise_lines(col("text")).alias("lines"))
    units = array_prepend("lines", _join_canonical_lines(col("lines")))
    digests = lines.select("doc_id", transform(units, _sha256_digest).alias("digests"))
    # Use an outer explode so that the optimizer does not recompute the digests just to filter out empty arrays.
    exploded_digests = posexplode_outer("digests").alias("unit", "digest")
    candidates = digests.select(
        "doc_id", col("digests")[0].alias("whole"), exploded_digests
    )
    matches = candidates.join(
        prepare_lookup_side(digest_lookup), "digest", "left"
    ).filter("unit = 0 OR entry IS NOT NULL")
    priority = struct(
        col("entry.license_id") == ALL_RIGHTS_RESERVED_ID, "unit", "entry"
    )
    best_match = F.min(when(col("entry").isNotNull(), priority)).alias("first")
    return (
        matches.groupBy("doc_id", "whole")
        .agg(best_match, sort_array(collect_set("entry.license_id")).alias("licenses"))
        .selectExpr(
            "doc_id",
            "first.entry.license_id",
            "first.entry.category",
            "CASE WHEN first.unit = 0 THEN 'text' WHEN first.unit > 0 THEN 'line' END AS matched",
            "licenses",
            "lower(hex(whole)) AS canonical_sha256",
        )
    )
