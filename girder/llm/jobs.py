"""Jobs ``job(spark, root) -> DataFrame`` that run the training-data operators over a data folder.

Texts and lists are reduced to digests here, so that results stay small and
can be compared; the operators themselves return them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from girder.llm import benchmark_leaks as leaks
from girder.llm import byte_pairs, language, near_duplicates, passages, personal_data, phrases, quality, secret_scan, shards
from girder.sources.intermediate import stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{root}/documents.parquet")


def documents_with_row(spark: SparkSession, root: str) -> DataFrame:
    """The documents with a long in ``row`` that stands for the place of each in its file, without storing a copy."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return spark.read.schema(DOCUMENTS).parquet(f"{root}/documents.parquet").withColumn("row", place)


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("item_id long, text string").parquet(f"{root}/benchmark.parquet")


def rank_file() -> str:
    """The tokenizer's rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s.kind == kind)).cast("long")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secrets_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and where all findings stand."""
    found = secret_scan.find_secrets(documents(spark, root))
    base = F.filter("found", secret_scan.is_base)
    counts = [count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, digest(span_list(base)).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def near_duplicates_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the group of documents that share four fifths of their word pairs, and whether it stays."""
    return near_duplicates.near_duplicate_groups(documents(spark, root), shingle_words=2)


def shard_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in one of 16 contiguous shards of near-equal byte size."""
    placed = shards.balanced_shards(documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokens_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of what they decode to."""
    encoded = byte_pairs.encode_texts(documents(spark, root).select("doc_id", "text"), rank_file()).drop("text")
    decoded = byte_pairs.decode_ids(encoded, rank_file())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def personal_data_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each base kind it holds, and where all findings stand."""
    found = personal_data.personal_data(documents(spark, root).select("doc_id", "text"))
    base = F.filter("found", lambda s: s.kind.isin(*personal_data.BASE_KINDS))
    counts = [count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, digest(span_list(base)).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that occur in documents: doc_id, item_id and the edits between them."""
    return leaks.benchmark_leaks(documents(spark, root), benchmark(spark, root))


def held_out() -> Column:
    """Marks a quarter of the documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language, learned from the documents that are not held out."""
    docs = documents(spark, root).select("doc_id", "text", "lang").withColumn("held_out", held_out())
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.identify_languages(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def unrepeated_words_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words it loses because an earlier document has the same 50 in a row, and the digest of the rest."""
    kept = passages.repeated_passages(documents(spark, root), window=50)
    return kept.select("doc_id", "n_words", "n_removed", digest(F.col("kept_text")).alias("kept_sha256"))


def phrases_per_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.collocations(documents(spark, root))


def quality_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that it is a good one, learned from labelled documents that are not held out, and whether it reaches 0.7."""
    described = stored(quality.with_statistics(documents(spark, root).select("doc_id", "text").withColumn("held_out", held_out())).drop("text"))
    labels = spark.read.schema("doc_id long, quality int").parquet(f"{root}/labels.parquet")
    model = quality.learn_quality(described.where("NOT held_out").join(labels, "doc_id"))
    scored = quality.with_quality(described, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
