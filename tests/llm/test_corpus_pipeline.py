"""The chained stages: each one's decisions must show in the encoded corpus."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import bpe
from starmart.llm.queries import vocabulary_path


def test_every_stage_takes_effect(spark, sf0001, work_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{work_dir}/{name}.parquet")
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = [r.doc_id for r in corpus_pipeline.keep_good(spark, given, work_dir).orderBy("doc_id").collect()]
    item = spark.read.parquet(f"{work_dir}/benchmark.parquet").where(F.length("text") > 80).orderBy("item_id").first().text

    def planted(first_id, text):
        return given.where(F.col("doc_id").isin(good[:3])).withColumn("doc_id", F.col("doc_id") + first_id).withColumn("text", text)

    # Made up for the test: copies, benchmark items, an address, junk and an empty text.
    rows = (given.union(planted(10**6, F.col("text"))).union(planted(2 * 10**6, F.concat(F.reverse("text"), F.lit(f" {item} "))))
            .union(planted(3 * 10**6, F.concat(F.initcap(F.translate("text", "aeiou", "eioua")), F.lit(" me@example.org"))))
            .union(planted(4 * 10**6, F.lit("# | "))).union(planted(5 * 10**6, F.lit(None).cast("string"))))
    rows.write.parquet(f"{work_dir}/documents.parquet")
    corpus = {r.doc_id: r for r in corpus_pipeline.run(spark, work_dir).collect()}

    assert {i // 10**6 for i in corpus} <= {0, 3} and set(corpus) & set(good)
    vocabulary = bpe.load_vocabulary(Path(vocabulary_path()).read_bytes())
    texts = [vocabulary.decode(b"".join(t.to_bytes(4, "little") for t in corpus[i].token_ids)).decode()
             for i in corpus if i >= 3 * 10**6]
    assert texts and all(t.endswith(" [EMAIL]") for t in texts)
