"""Corpus jobs over whole tables, as functions of the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.extraction import extract_main_text
from tidewatch.llm.language import identify_languages, train_language_model
from tidewatch.llm.mixing import words_taken
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.personal_data import KINDS, find_personal_data
from tidewatch.llm.quality import judge_quality
from tidewatch.llm.search import search
from tidewatch.llm.simhash import hex_digits, near_duplicates
from tidewatch.llm.spans import remove_repeated_spans
from tidewatch.llm.token_planes import read_token_planes, write_token_planes
from tidewatch.llm.tokens import vocabulary_file
from tidewatch.llm.toxicity import score_toxicity, train_toxicity_model
from tidewatch.llm.weighted_sampling import compare_with_next
from tidewatch.session import new_work_path
from tidewatch.sources.tables import read_table


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file())


def token_plane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files, as read back from the files."""
    path = new_work_path(spark, "token-planes")
    write_token_planes(read_table(spark, data_dir, "documents"), vocabulary_file(), path)
    return read_token_planes(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    return words_taken(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", hex_digits(F.col("simhash")).alias("fingerprint"), "component_id")


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too, and how many words went."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _remainder(column: str, divisor: int) -> Column:
    """A number from 0 below ``divisor`` that is fixed for an id; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    model = train_toxicity_model(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of the ids."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(_remainder("doc_id", 4) != 2).select("doc_id", "text", F.col("lang").alias("label"))
    return identify_languages(docs.select("doc_id", "text"), train_language_model(known)).select(
        "doc_id", F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), "lang_accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it keeps to what is usual in its language and source."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "unusual")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weighted-sampling fingerprint of every document, next to those of an edited text and its neighbour."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_next(read_table(spark, data_dir, "documents"), parts)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data; counts and a digest of the strict forms, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("personal_data", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to see which items the corpus may give away."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
