"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that processes its entire input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import (
    contamination_report,
    find_leaks,
    split_question_answer,
)
from riskloom.llm.embedding_dedup import cluster_embeddings
from riskloom.llm.language_id import LanguageModel, identify_languages
from riskloom.llm.licences import scan_licences
from riskloom.llm.packing import tokenize_and_chunk, pack_chunks
from riskloom.llm.simhash import cluster_by_simhash
from riskloom.llm.suffix_dedup import remove_repeats
from riskloom.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from riskloom.llm.tokenization import resolve_tokenizer_path
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from riskloom.sources.scratch import new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_REPEAT_BYTES = 100
MIN_COSINE = 0.93
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split each into question and answer."""
    return split_question_answer(read_corpus_table(spark, data_dir, "benchmark"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity on the scale of the ``toxic`` labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "int(toxic) AS grade"
    )
    return score_toxicity(docs, ToxicityModel.fit(docs, labels))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_corpus_table(spark, data_dir)
    return contamination_report(
        docs, find_leaks(docs, read_benchmark_items(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training by id checksum."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return remove_repeats(
        read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document chunk."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document declares and how restrictive they are."""
    return scan_licences(read_corpus_table(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster within its label."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as token files and return each document's index entry and checksum."""
    output_path = output_path or new_scratch_path(spark)
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, output_path, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    checksums = read_token_files(spark, output_path).selectExpr(
        "doc_id", "crc32(ids) AS ids_crc32"
    )
    return read_token_index(spark, output_path).join(checksums, "doc_id")
