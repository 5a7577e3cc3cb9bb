"""Operators that compare documents with each other, against brute force on small tables."""

import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import repeats, sharding, simhash, warc
from tests.llm.cases import documents, odd_texts, words


def _components(ids, linked):
    smallest = list(ids)
    for _ in ids:
        for i, j in linked:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    return smallest


def test_near_duplicates_equal_brute_force(spark):
    rows = [r for r in odd_texts() if r[0] is not None] + [(50 + i, odd_texts()[35 % 20][1] + f" w{i}") for i in range(8)]

    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([plain(t) for _, t in rows], dtype=np.uint64)
    linked = list(zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)))
    want = {(i, f"{int(p):016x}", c) for (i, _), p, c in zip(rows, prints, _components([i for i, _ in rows], linked))}
    assert {tuple(r) for r in simhash.near_duplicate_components(documents(spark, rows)).collect()} == want
    assert simhash.near_duplicate_components(documents(spark, [])).count() == 0


def test_full_buckets_are_dealt_into_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 5)
    # A chain: neighbours differ in one bit, the ends in many.
    chain = [0]
    for bit in range(40):
        chain.append(chain[-1] ^ (1 << bit))
    far = [(1 << 63) - 1]
    distinct = spark.createDataFrame([(fp, n) for n, fp in enumerate(chain + far)], "fp bigint, node bigint")
    found = simhash.connected_components(simhash.fingerprint_links(distinct)).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(1, 41)}


def _without_repeats(rows):
    size = repeats.MATCH_BYTES
    texts = [(i, (t or "").encode()) for i, t in rows]
    often = Counter(b[p:p + size] for _, b in texts for p in range(len(b) - size + 1))
    want = []
    for i, data in texts:
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1):
            if often[data[p:p + size]] > 1:
                gone[p:p + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for j, g in enumerate(gone) if g and (not j or not gone[j - 1]))
        want.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(want, key=str)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_repeated_strings_equal_brute_force(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = repeats.remove_repeats(documents(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r)[:5] for r in found), key=str) == _without_repeats(odd_texts())
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_texts_around_a_common_notice_are_not_gathered(spark, work_dir, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_SHARE", 1)
    monkeypatch.setattr(repeats, "COMMON_IN_SAMPLE", 12)
    rng = random.Random(3)
    notice = words(rng, 200).encode()[:395].decode(errors="ignore")
    # Different texts around the notice; some share a few more characters, a few are copies.
    rows = [(100 + i, f"{words(rng, 60)}{'abcdefgh'[:i % 9]}{notice}{'hgfedcba'[:i % 7]}{words(rng, 60)}") for i in range(150)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)] + odd_texts()
    docs = documents(spark, rows)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    groups = repeats.window_groups(keyed, work_dir).where("core is not null").groupBy("core").count()
    assert groups.agg(F.max("count")).first()[0] < 12
    found = repeats.remove_repeats(docs)
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == _without_repeats(rows)


def test_shards_hold_everything_and_nearly_equal_bytes(spark):
    rows = odd_texts() + [(1000 + i, "same text") for i in range(3000)]
    placed = sharding.assign_shards(documents(spark, rows), shards=4).collect()
    assert Counter(r.doc_id for r in placed) == Counter(i for i, _ in rows)
    sizes = {i: len((t or "").encode()) + 1 for i, t in rows}
    assert all(r["size"] == sizes[r.doc_id] for r in placed)
    assert dict(rows)[30] is None and next(r for r in placed if r.doc_id == 30).text_crc32 == zlib.crc32(b"")
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(sizes[i] for i, _ in rows) / 4) <= 2 * max(sizes.values())
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_pages_survive_the_archives(spark, work_dir):
    long, short = "<p>é" * 40, "<p>same"
    pages = [(5, "http://a b/\r\nx", long), (2, None, long), (9, "u", long), (3, "u", short), (4, "u", short), (6, "u", None),
             (7, "u", "x" * 3_000_000), (8, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id bigint, url string, html string, digest string")
    names = warc.write_archives(table, f"{work_dir}/streams")
    names.write.parquet(f"{work_dir}/names")
    made = warc.normalise_archives(spark.read.parquet(f"{work_dir}/names"), f"{work_dir}/streams", f"{work_dir}/out")
    made.write.parquet(f"{work_dir}/made")
    rows = {r.page_id: r for r in warc.read_archives(spark.read.parquet(f"{work_dir}/made"), f"{work_dir}/out").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {i: 2 if i in (5, 9) else None for i, _, _ in pages}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert rows[page].html == (None if page in (5, 9) else html or "")


def test_a_stream_of_several_members_is_read_as_one(spark):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    stream = gzip.compress(record[:30]) + gzip.compress(record[30:] + record)
    out = io.BytesIO()
    members = list(warc.normalise_stream(io.BytesIO(stream), out))
    assert [gzip.decompress(out.getvalue()[a:a + n]) for a, n in members] == [record, record]
