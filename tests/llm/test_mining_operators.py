"""Phrases, vector clusters and chunked encoding, against brute force or the tokenizer itself."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import centroids, chunked_bpe, phrases
from tests.llm.cases import documents, odd_texts


def _collocations(rows, support, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if len(p) > 1 and a >= support}
        found = []
        for p, a in often.items():
            score, cut = min((2000000 * a // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                       for q, b in often.items()):
                found.append((-score, -a, " ".join(p).encode(), held[p[:cut]], held[p[cut:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])}
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(3)
    names = ["new", "York", "city", "hall", "The", "of", "é", "日本", "a\x00b", "x"]

    def text():
        parts = rng.choices(names, weights=range(1, 11), k=rng.randint(0, 60))
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for w in parts)

    rows = [(rng.choice(["en", "en", None, "und", "de"]), text()) for _ in range(150)] + [("en", None), ("en", ""), ("fr", " ")]
    rows += [("de", "Guten tag herr general direktor")] * 35
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    for support, top in ((30, 2000), (9, 7)):
        found = phrases.find_collocations(docs, support, top).collect()
        assert {tuple(r) for r in found} == _collocations(rows, support, top)
        assert len(found) == len({tuple(r) for r in found}) > 5
    assert phrases.find_collocations(docs.limit(0)).count() == 0


def _clusters(vectors, starts, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(starts))

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in vectors:
            groups[nearest(v)[1]].append(v)
        starts = [[sum(x) // len(x) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(starts)]
    return [nearest(v) for v in vectors], starts


@pytest.mark.parametrize("spread", [0.3, 0.01, 300_000.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, spread) for _ in range(6)]) for i in range(200)]
    rows += [(200 + i, rows[i % 3][1]) for i in range(30)] + [(7, rows[9][1])]
    odd = [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 5 + [None]), (304, [math.nan] * 6), (305, [math.inf] * 6)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd],
                                  "vec_id bigint, embedding array<double>, id int, cluster int").repartition(4)
    found = centroids.cluster_vectors(table, F.lpad(F.col("vec_id").cast("string"), 9, "0"), 12, 3, 6)
    steps = {(i, tuple(math.floor(x * 256) for x in v)) for i, v in rows if all(abs(x) < 2 ** 19 for x in v)}
    kept = sorted([(i, [math.floor(x * 256) for x in v]) for i, v in rows if all(abs(x) < 2 ** 19 for x in v)])
    assigned, moved = _clusters([v for _, v in kept], [v for _, v in kept[:12]], 3)
    assert len(steps) <= len(kept) and found.centroids == moved
    assert sorted(tuple(r) for r in found.assigned.collect()) == sorted((i, c, d) for (i, _), (d, c) in zip(kept, assigned))


def test_clusters_of_no_or_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.0, -1.0])], "vec_id bigint, embedding array<float>")
    assert centroids.cluster_vectors(table.limit(0), F.col("vec_id"), dimensions=2).assigned.count() == 0
    few = centroids.cluster_vectors(table, F.col("vec_id"), dimensions=2)
    assert sorted(tuple(r) for r in few.assigned.collect()) == [(1, 0, 0), (2, 1, 0)]


def test_chunked_encoding_equals_the_tokenizer(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(11)
    marks = ["'re", "'ll", " ", "  ", "\n", "\n\n ", "\t", " ", "<|endoftext|>", "é", "😀", "don't", "12", "...", "word", " the",
             "!\x1c!", "\x85", "\u180e", "\u3000", "\u200b"]
    mixed = [("".join(rng.choices(marks, k=rng.randint(1, 400)))) for _ in range(60)]
    shared = " ".join(rng.choices(["alpha", "beta's", "gamma,"], k=2000))
    rows = odd_texts() + [(100 + i, t) for i, t in enumerate(mixed)] + [(200, "x " + shared), (201, "yy" + shared + "<|endoftext|>")]
    for size in (1024, 16):
        monkeypatch.setattr(chunked_bpe, "CHUNK_BYTES", size)
        encoder = chunked_bpe.ChunkEncoder(open(path, encoding="utf-8").read())
        texts = [(t or "").encode() for _, t in rows]
        assert all(b"".join(chunked_bpe.cut_chunks(t)) == t for t in texts)
        for text, ids in zip(texts, encoder.encode(texts)):
            assert memoryview(ids).cast("I").tolist() == tokenizer.encode(text.decode(), add_special_tokens=False).ids
            assert encoder.decode(ids) == text
    found = chunked_bpe.encode_by_chunks(documents(spark, rows), path).collect()
    assert len(found) == len(rows) and all(r.n_tokens == len(r.token_ids) for r in found)
    assert chunked_bpe.encode_by_chunks(documents(spark, []), path).count() == 0


def test_shared_passages_are_cut_alike():
    rng = random.Random(1)
    passage = bytes(rng.choices(range(97, 123), k=20_000))
    cut = [set(chunked_bpe.cut_chunks(before + passage)) for before in (b"", b"some other start ")]
    assert len(cut[0] & cut[1]) >= len(cut[0]) - 2 > 5
