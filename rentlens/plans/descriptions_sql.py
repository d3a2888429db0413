"""DuckDB SQL equivalents of the `descriptions` queries."""

from rentlens.functions.text import BOILERPLATE_PHRASES
from rentlens.plans.cleaning_sql import CLEANED_WITH_SCRAPE_ORDER
from rentlens.plans.enrichment_sql import enrich_listings_sql
from rentlens.plans.sightings_sql import FIRST_SIGHTINGS

_WHITESPACE_CHARS = r"\t-\r\x85\pZ"
_PHRASE_LIST_SQL = str(list(BOILERPLATE_PHRASES))
_REFERENCE_CODE_PATTERN = (
    rf"Please use the reference[{_WHITESPACE_CHARS}]+[A-Za-z0-9][^\n]*"
)


def _split_sentences_sql(text_expr: str) -> str:
    delimited_expr = rf"regexp_replace({text_expr}, '([.!?])[{_WHITESPACE_CHARS}]+', '\1' || chr(1), 'g')"
    return f"[piece FOR piece IN string_split({delimited_expr}, chr(1)) IF piece <> '']"


def _content_sentences_sql(text_expr: str) -> str:
    has_boilerplate = f"list_bool_or([contains(lower(sentence), phrase) FOR phrase IN {_PHRASE_LIST_SQL}])"
    return f"list_filter({_split_sentences_sql(text_expr)}, lambda sentence: NOT {has_boilerplate})"


CLEAN_DESCRIPTIONS = rf"""
    SELECT id, coalesce(list_aggregate({_content_sentences_sql("edited")}, 'string_agg', ' '), edited) AS clean_description
    FROM (SELECT id, regexp_replace(regexp_replace(description, 'https?://[!a-z$-_]+', '', 'g'),
                                    '\.([^{_WHITESPACE_CHARS}])', '. \1', 'g') AS edited
          FROM {FIRST_SIGHTINGS})
"""

FILTER_DESCRIPTION_SENTENCES = f"""
    SELECT id, sentences,
           CASE WHEN sentences = [] THEN '' ELSE list_aggregate(sentences, 'string_agg', chr(10)) END AS joined,
           (len({_split_sentences_sql("description")}) - len(sentences))::INTEGER AS dropped
    FROM (SELECT id, description, {_content_sentences_sql("description")} AS sentences FROM {FIRST_SIGHTINGS})
"""

STRIP_REFERENCE_CODES = f"""
    SELECT id, regexp_replace(regexp_replace(description, '{_REFERENCE_CODE_PATTERN}', '', 'g'),
                              '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS stripped,
           len(regexp_extract_all(description, '{_REFERENCE_CODE_PATTERN}'))::INTEGER AS passages
    FROM {FIRST_SIGHTINGS}
"""

BOILERPLATE_PHRASE_COUNTS = f"""
    WITH found AS (
        SELECT id, [wanted FOR wanted IN {_PHRASE_LIST_SQL} IF contains(lower(sentence), wanted)] AS phrases
        FROM (SELECT id, unnest({_split_sentences_sql("description")}) AS sentence FROM {FIRST_SIGHTINGS})
    )
    SELECT phrase, count(id) AS sentences, count(id) FILTER (reasons = 1) AS only_reason, count(DISTINCT id) AS listings
    FROM (SELECT unnest({_PHRASE_LIST_SQL}) AS phrase)
    LEFT JOIN (SELECT id, unnest(phrases) AS phrase, len(phrases) AS reasons FROM found) USING (phrase)
    GROUP BY phrase
"""

TEXT_DATASET_WITHOUT_VECTORS = f"""
    SELECT id, borough_id, zone_id,
           row_number() OVER (ORDER BY batch_file, batch_pos, borough_id, zone_id) - 1 AS row_index,
           price, borough, zone, joined AS clean_description
    FROM ({enrich_listings_sql(CLEANED_WITH_SCRAPE_ORDER)}) JOIN ({FILTER_DESCRIPTION_SENTENCES}) USING (id)
    WHERE price IS NOT NULL AND added_on IS NOT NULL AND bedrooms <= 8 AND bathrooms <= 6
"""
