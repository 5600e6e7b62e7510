"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema. See each stage's operators for how they
handle null, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pendopo.llm import curriculum, queries
from pendopo.llm.language import identify_language
from pendopo.llm.near_duplicates import without_duplicates
from pendopo.llm.toxicity import toxicity_score
from pendopo.sources.files import store
from pendopo.sources.scratch import create_scratch_folder

MIN_LANGUAGE_CONFIDENCE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the `labels` table."""
    lexicon = queries.fit_training_lexicon(spark, docs, sf_dir)
    return docs.filter(toxicity_score(lexicon) < queries.TOXICITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or have a low language confidence score.

    If no document has a language label, there is nothing to train on and all documents are kept.
    """
    model = queries.fit_training_language_model(docs)
    if not model.languages:
        return docs
    return docs.filter(identify_language(model)["score"] > MIN_LANGUAGE_CONFIDENCE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as many times as the curriculum samples it, in training order.

    Documents are never truncated: a source's last document is kept if at least half of it fits
    within the word budget.
    """
    sizes = curriculum.measure_document_sizes(docs)
    samples = curriculum.plan_epoch_samples(sizes, queries.scheduled_targets(sizes))
    return curriculum.apply_training_order(
        docs, samples.filter(2 * col("words") >= col("size"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences, numbered in training order.

    Each chunk includes its token `ids`, so the sequences can be read without the source text.
    """
    return queries.build_training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
