"""Clean and embed the free-text listing descriptions."""

from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    flatten,
    lit,
    lower,
    size,
    transform,
)

from rentlens.functions import text
from rentlens.ml.sentences import SentenceBorders, learn_borders
from rentlens.ml.text import (
    DescriptionCleaner,
    EncoderFactory,
    TextEmbedder,
    with_embedding,
)
from rentlens.operators.ranking import with_row_index
from rentlens.operators.sampling import luck
from rentlens.plans.cleaning import first_usable_sightings
from rentlens.plans.enrichment import DEFAULT_RULES, ENRICHED_KEY, CityMap, enrich
from rentlens.plans.sightings import read_deduplicated_listings
from rentlens.schemas import SCRAPE_ORDER_COLUMNS
from rentlens.session import checkpoint_dataframe, make_temp_path
from rentlens.settings import SEED, EnrichmentRules
from rentlens.sources.tables import read_input_table, write_table

# The text dataset has no price cap, but excludes listings with implausible room counts or no `added_on` date.
TEXT_DATASET_RULES = replace(
    DEFAULT_RULES,
    price_below=None,
    max_bedrooms=8,
    max_bathrooms=6,
    require_added_on=True,
)


def write_text_dataset(
    raw_listings_df: DataFrame,
    city_map: CityMap,
    output_path: str,
    encoder: EncoderFactory | Transformer | None = None,
    rules: EnrichmentRules = TEXT_DATASET_RULES,
    seed: int = SEED,
) -> DataFrame:
    """Write the enriched listings in random order, with a scrape-order `row_index`, cleaned description and embedding."""
    enriched_df = enrich(first_usable_sightings(raw_listings_df), city_map, rules)
    enriched_df = enriched_df.withColumn("luck", luck(ENRICHED_KEY, seed, "shuffle"))
    join_keys = ["luck", *ENRICHED_KEY]
    # Sort only the key columns. Joining the row index back on a random key also randomizes the row order.
    row_index_df = with_row_index(
        enriched_df.select(*join_keys, *SCRAPE_ORDER_COLUMNS),
        [*SCRAPE_ORDER_COLUMNS, "borough_id", "zone_id"],
    )
    indexed_df = enriched_df.join(
        row_index_df.drop(*SCRAPE_ORDER_COLUMNS).hint("merge"), join_keys
    ).select(*enriched_df.columns, "row_index")
    clean_description_col = array_join(
        text.drop_boilerplate(text.split_sentences("description")), "\n"
    )
    cleaned_df = (
        indexed_df.sortWithinPartitions("luck")
        .drop("luck", *SCRAPE_ORDER_COLUMNS)
        .withColumn("clean_description", clean_description_col)
    )
    return write_table(
        with_embedding(cleaned_df, "clean_description", encoder=encoder), output_path
    )


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip URLs and boilerplate from the descriptions, keeping the boilerplate if no other text would remain."""
    return (
        DescriptionCleaner()
        .transform(read_deduplicated_listings(spark, tables_dir, "description"))
        .drop("description")
    )


def filter_description_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the descriptions into sentences and return those without boilerplate, as an array and as a joined string."""
    listings_df = read_deduplicated_listings(
        spark, tables_dir, "description"
    ).withColumn("all", text.split_sentences("description"))
    return listings_df.withColumn("sentences", text.drop_boilerplate("all")).select(
        "id",
        "sentences",
        array_join("sentences", "\n").alias("joined"),
        (array_size("all") - array_size("sentences")).alias("dropped"),
    )


def learn_sentence_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from all descriptions which periods are not sentence boundaries, so cleaning keeps or drops whole sentences."""
    descriptions_df = read_deduplicated_listings(spark, tables_dir, "description")
    model_path = make_temp_path(spark, "sentence-borders")
    preprocessed_df = checkpoint_dataframe(
        descriptions_df.select(
            "id", text.preprocess_description("description").alias("edited")
        )
    )
    learn_borders(preprocessed_df, "edited").save(spark, model_path)
    sentences_df = preprocessed_df.withColumn(
        "sentences", SentenceBorders.load(spark, model_path).split("edited")
    )
    return sentences_df.withColumn(
        "clean_description",
        text.join_content_sentences(col("sentences"), col("edited")),
    )


def strip_reference_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove agents' requests to quote a reference code from the descriptions."""
    return read_deduplicated_listings(spark, tables_dir, "description").select(
        "id",
        text.strip_reference_requests("description").alias("stripped"),
        text.count_reference_requests("description").alias("passages"),
    )


def count_phrases(
    descriptions_df: DataFrame, phrases: tuple[str, ...] = text.BOILERPLATE_PHRASES
) -> DataFrame:
    """Count the `sentences` and `listings` containing each phrase, and the sentences matching only it (`only_reason`).

    Matches are counted per description before aggregating, so no sentence text is shuffled.
    """
    phrase_array = lit([phrase.lower() for phrase in phrases])
    sentences = text.split_sentences(lower("description"))
    matches_per_sentence = transform(
        sentences,
        lambda sentence: F.filter(
            phrase_array, lambda phrase: sentence.contains(phrase)
        ),
    )
    counts_df = (
        descriptions_df.select(
            F.filter(matches_per_sentence, lambda matches: size(matches) > 0).alias(
                "hits"
            )
        )
        .select("hits", explode(array_distinct(flatten("hits"))).alias("phrase"))
        .selectExpr(
            "phrase",
            "size(filter(hits, hit -> array_contains(hit, phrase))) AS sentences",
            "size(filter(hits, hit -> hit = array(phrase))) AS only_reason",
            "1 AS listings",
        )
    )
    zero_counts_df = descriptions_df.sparkSession.range(0, 1, 1, 1).select(
        explode(phrase_array), lit(0), lit(0), lit(0)
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("phrase")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in counts_df.columns[1:]])
    )


def boilerplate_phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much text each boilerplate phrase removes, to help tune the phrase list."""
    return count_phrases(read_deduplicated_listings(spark, tables_dir, "description"))


def embed_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each cleaned description as a unit vector of hashed word counts. This is not a semantic embedding."""
    pipeline = PipelineModel([DescriptionCleaner(), TextEmbedder()])
    return pipeline.transform(
        read_deduplicated_listings(spark, tables_dir, "description")
    ).drop("description")


def build_text_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dataset for text models: enriched listings with their cleaned descriptions, embeddings and row index."""
    raw_listings_df = read_input_table(spark, tables_dir, "raw_listings")
    city_map = CityMap.from_tables(spark, tables_dir)
    return write_text_dataset(
        raw_listings_df, city_map, make_temp_path(spark, "text-dataset")
    ).select(
        *ENRICHED_KEY,
        "row_index",
        "price",
        "borough",
        "zone",
        "clean_description",
        "embedding"
    )
