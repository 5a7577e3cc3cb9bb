"""The training-data operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (bpe, centroids, chunked_bpe, decontaminate, html_text, licenses, phrases, pii, quality, repeats,
                          sharding, simhash, warc)
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, edits, start, end."""
    return decontaminate.contaminated_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.personal_data_summary(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_summary(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, make them seekable and read them back."""
    folder = new_work_dir(spark, "warc")
    written = warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    # The names are stored first, so a later read never writes archives anew.
    written.write.parquet(f"{folder}/written")
    names = spark.read.schema(written.schema).parquet(f"{folder}/written")
    # A task for each archive, however few bytes the names take.
    names = names.repartition(max(1, names.count()))
    made = warc.normalise_archives(names, f"{folder}/streams", f"{folder}/archives")
    made.write.parquet(f"{folder}/normalised")
    names = spark.read.schema(made.schema).parquet(f"{folder}/normalised")
    names = names.repartition(max(1, names.count()))
    return warc.read_archives(names, f"{folder}/archives").drop("html")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), with_text=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path(), with_ids=False)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.find_collocations(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the squared distances summed and a digest of the centroid."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"),
                                      F.sha2(F.concat(F.lit("2:"), F.col("vec_id")), 256))
    held = dict(found.assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    sums = F.array(*[F.lit(held.get(i, 0)).cast("bigint") for i in range(len(digests))])
    return found.assigned.select("vec_id", "cluster", "distance", F.get(sums, F.col("cluster")).alias("cluster_inertia"),
                                 F.lit(sum(held.values())).cast("bigint").alias("inertia"),
                                 F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"))


def chunked_token_counts(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document under the English tokenizer, with digests of ids and decoded text."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chunked_bpe.encode_by_chunks(read_table(spark, data_dir, "documents"), path, with_ids=False)
