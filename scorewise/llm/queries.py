"""Ready-made corpus jobs: each reads its tables from a folder and returns one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import (byte_pairs, collocations, decontaminate, lines, mixing, search, simhash, substrings, suffixes, tokens,
                           toxicity, vectors, warc)
from scorewise.llm.tokens import tokenizer_file
from scorewise.session import work_dir
from scorewise.tables import read_table


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC files, and check them as they are read back."""
    path = work_dir(spark, "token-ids")
    tokens.write_token_ids(read_table(spark, folder, "documents"), path, tokenizer_file())
    return tokens.token_checksums(tokens.read_token_ids(spark, path))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def warc_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, equal payloads once, and list the records read back."""
    path = work_dir(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), path)
    records = warc.read_warc(spark, path).where("gap_reason is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between the item and its copy."""
    return decontaminate.find_test_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of ``labels.toxic``, learned from labelled documents outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~toxicity.held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(documents, toxicity_model(spark, folder))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after 50-word passages that an earlier document holds are removed."""
    kept = substrings.remove_repeated_windows(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors whose cosine is at least 0.9 and keep the smallest id of each group."""
    return vectors.near_vector_groups(read_table(spark, folder, "embeddings"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after 200-byte strings that occur elsewhere are removed."""
    kept = suffixes.remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after repeated blocks of lines are removed."""
    kept = lines.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model(spark: SparkSession, folder: str) -> mixing.DomainClassifier:
    """A classifier of the documents' language labels."""
    return mixing.fit_domains(read_table(spark, folder, "documents").select("text", F.col("lang").alias("domain")))


def language_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that smaller languages get a larger share of the tokens."""
    return mixing.mixing_rates(read_table(spark, folder, "documents"), language_model(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-pair vocabulary, decode the ids, and return digests of both."""
    ranks = byte_pairs.rank_file()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, from an index of all documents."""
    path = work_dir(spark, "search-index")
    search.write_index(read_table(spark, folder, "documents"), path)
    return search.search(spark.read.schema(search.INDEX).parquet(path), read_table(spark, folder, "benchmark"))
