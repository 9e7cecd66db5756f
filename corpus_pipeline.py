"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and the folder of the tables.
All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.corpus import free_name, kept_table
from tidewatch.llm.language import identify_languages, train_language_model
from tidewatch.llm.mixing import mixed_documents
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.spans import remove_repeated_spans
from tidewatch.llm.tokens import vocabulary_file
from tidewatch.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose language the model, fitted on the labelled ones, can't tell."""
    model = train_language_model(docs.select("doc_id", "text", F.col("lang").alias("label")))
    accepted = free_name(docs, "lang_accepted")
    return identify_languages(docs, model).where(F.col(accepted)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints of 4-word shingles differ in up to 4 bits."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing else is left."""
    cleaned, removed = remove_repeated_spans(docs), free_name(docs, "removed_words")
    left = cleaned.where((F.col(removed) == 0) | (F.trim("text") != "")).select(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens: a row per piece, with its place."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_to_targets),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each but the last returns is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
