"""Five-stage :mod:`riskloom.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.decontamination import drop_contaminated, find_leaks
from riskloom.llm.language_id import LanguageModel, filter_by_language_score
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.suffix_dedup import strip_repeats
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import write_table


def recognise_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and drop rows with a null id."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars``."""
    stripped = strip_repeats(docs, queries.MIN_REPEAT_BYTES)
    return stripped.withColumn("n_chars", F.length("text")).to(docs.schema.toNullable())


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain the question and answer of a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, queries.read_benchmark_items(spark, sf_dir))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to every chunk of the remaining documents."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", recognise_languages),
    ("simhash_dedup", merge_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_test_items),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to shared scratch."""
    scratch_dir = new_scratch_path(spark)
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
