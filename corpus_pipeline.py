"""Prepare a training corpus: screen, thin out copies, decontaminate, mix, and write token ids.

Each stage takes the documents that the stage before it kept. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import decontaminate, mixing, queries, simhash, tokens, toxicity
from scorewise.session import work_dir
from scorewise.tables import read_table


def screen_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.toxicity_scores(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where("predicted = 0").select(docs.columns)


def thin_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=2)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of smaller languages repeated so that the languages' shares of tokens meet their targets."""
    rates = mixing.mixing_rates(docs, queries.language_model(spark, sf_dir))
    repeated = (rates.select(F.col("doc_id").alias("_rated"), mixing.copies_for(F.col("rate"), "doc_id").alias("_copies"))
                .where("_copies <> 1").groupBy("_rated").agg(F.max("_copies").alias("_copies")))
    return (docs.join(repeated, docs["doc_id"] == repeated["_rated"], "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents as ORC files, and a checksum of each document as read back."""
    path = work_dir(spark, "corpus-tokens")
    tokens.write_token_ids(docs, path, queries.tokenizer_file())
    return tokens.token_checksums(tokens.read_token_ids(spark, path))


STAGES = [
    ("toxicity", screen_toxicity),
    ("simhash near-dedup", thin_near_copies),
    ("benchmark decontamination", remove_test_items),
    ("mixing to target weights", mix_languages),
    ("token id output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
