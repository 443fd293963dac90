"""From raw documents to training sequences: filter, deduplicate and pack a text corpus.

Each stage takes the documents that the one before kept and returns what it keeps, written as
Parquet in between, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.llm import common, language_id, packing, quality_rules, simhash_dedup, substring_dedup
from roadsift.llm.bpe import tokenizer_text


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ratios = quality_rules.fit_ratios(docs, quality_rules.trusted_ids(spark, sf_dir))
    return quality_rules.apply_rules(docs, ratios).where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the filters know: a third of their n-grams at least fit it."""
    filters = language_id.trained_filters(docs)
    named = language_id.predict_languages(docs, filters)
    return named.where((F.col("lang_pred") != language_id.UNDETERMINED)
                       & (F.col("lang_score") >= 1 / 3)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies.

    One row of each group stays, also where rows share an id; a null id comes after all others.
    """
    # Written once, so that a row keeps its number however often it is read.
    rows = common.saved(docs.withColumn("row number", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.col("row number").alias("row"))
    groups = simhash_dedup.near_copies(rows.select(key.alias("doc_id"), "text"), shingle=4, distance=4)
    first = groups.where("id.row = component.row").select(F.col("id.row").alias("row number"))
    return rows.join(first, "row number", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages of 20 words and more that an earlier one has."""
    return substring_dedup.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their places in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = common.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = common.saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
