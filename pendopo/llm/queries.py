"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha1,
    when,
)

from pendopo.llm import curriculum
from pendopo.llm.fingerprints import fingerprint
from pendopo.llm.language import LanguageModel, fit_language_model, identify_language
from pendopo.llm.lexicon import Lexicon
from pendopo.llm.licenses import scan_licenses
from pendopo.llm.near_duplicates import classify_duplicates
from pendopo.llm.neighbours import VectorIndex
from pendopo.llm.packing import tokenize_and_split, pack_pieces
from pendopo.llm.scoring import score_documents
from pendopo.llm.steps import row_order
from pendopo.llm.texts import in_fold
from pendopo.llm.toxicity import fit_lexicon, toxicity_score
from pendopo.llm.warc import Archive, with_response
from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import materialize, resolve_output_path

TOXICITY_THRESHOLD = 0.5

# Source weights at the start, middle and end of training, with means of 5, 2 and 1: the highest
# weights decay while the lowest ramp up.
SOURCE_SCHEDULES = ((6.5, 5.0, 3.5), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

_CLASSIFIER_TEST_FOLD = 0
_SCORING_TEST_FOLD = 1
_QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multiset hash of each document's paragraphs."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's record and payload metadata."""
    archive = Archive(spark, resolve_output_path(spark, folder, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records_df = archive.records().withColumns(
        {
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    resolved_df = with_response(
        records_df.drop("payload"), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(_SCORING_TEST_FOLD)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % _QUERY_STRIDE == 0)
    return VectorIndex.build(embeddings).search(queries)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def fit_training_lexicon(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Lexicon:
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(_CLASSIFIER_TEST_FOLD)
    )
    return fit_lexicon(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity_score(fit_training_lexicon(spark, documents, data_dir))
    return documents.select(
        "doc_id", in_fold(_CLASSIFIER_TEST_FOLD).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))


def build_packing_layout(documents: DataFrame, keep_order: bool = False) -> DataFrame:
    """Compute each piece's placement, replacing token ids with a checksum to avoid shuffling them.

    With `keep_order`, sequence ids follow the input row order.
    """
    pieces = tokenize_and_split(
        documents, order=row_order(documents) if keep_order else None
    )
    metadata_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(metadata_df, order="order" if keep_order else None).drop("order")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Build the packing layout in input row order, including each piece's token `ids`.

    Packing shuffles several times, so the ids are materialized and joined back to shuffle them only
    once. Use `assemble_sequences` to aggregate the result to one row per sequence.
    """
    pieces = tokenize_and_split(documents, order=row_order(documents))
    metadata_cols = {"ids_crc32": crc32("ids"), "key": monotonically_increasing_id()}
    pieces = materialize(pieces.withColumns(metadata_cols))
    layout_df = pack_pieces(pieces.drop("ids"), order="order").drop("order")
    return (
        layout_df.hint("shuffle_hash")
        .join(pieces.select("key", "ids"), "key")
        .drop("key")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 2048-token sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return classify_duplicates(read_table(spark, data_dir, "documents"))


def fit_training_language_model(documents: DataFrame) -> LanguageModel:
    return fit_language_model(documents.filter(~in_fold(_CLASSIFIER_TEST_FOLD)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    prediction = identify_language(fit_training_language_model(documents))
    return documents.select(
        "doc_id",
        in_fold(_CLASSIFIER_TEST_FOLD).alias("held_out"),
        prediction.alias("found"),
    ).select("doc_id", "held_out", "found.*")


def scheduled_targets(sizes_df: DataFrame) -> DataFrame:
    return curriculum.compute_source_targets(
        sizes_df, curriculum.assign_schedules_round_robin(sizes_df, SOURCE_SCHEDULES)
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, sorted by first position."""
    sizes_df = curriculum.measure_document_sizes(
        read_table(spark, data_dir, "documents")
    )
    targets_df = scheduled_targets(sizes_df)
    samples_df = (
        curriculum.plan_epoch_samples(sizes_df, targets_df)
        .groupBy("doc_id", "key")
        .agg(F.sum("words").alias("taken"), collect_list("position").alias("positions"))
    )
    mix_df = lookup_join(
        lookup_join(sizes_df, targets_df, ["source"]), samples_df, ["doc_id", "key"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        coalesce(array_sort("positions"), array()).alias("positions"),
    )
    return mix_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
