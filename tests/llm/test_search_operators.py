"""Operators that read each text on its own, against plain versions of the same search."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from starmart.llm import bpe, decontaminate, html_text, licenses, pii, quality
from starmart.llm.boosted_trees import train
from starmart.llm.queries import vocabulary_path
from tests.llm.cases import documents, odd_texts


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(vocabulary_path(), "rb") as file:
        return file.read()


def test_token_ids_equal_those_of_the_reference_tokenizer(rank_file):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
    tokenizer = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = bpe.load_vocabulary(rank_file)
    texts = [t or "" for _, t in odd_texts()] + ["it's 12,5 <|endoftext|>  \n x", "ab" * 700, "a" * 511, "!" * 3000]
    for text, ids in zip(texts, bpe.Encoder(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_encoding_keeps_every_row(spark, rank_file):
    rows = bpe.encode_documents(documents(spark), vocabulary_path()).collect()
    assert len(rows) == len(odd_texts())
    assert all(len(r.token_ids) == r.n_tokens for r in rows)
    assert bpe.encode_documents(documents(spark, []), vocabulary_path()).count() == 0


def test_items_are_found_with_edits_and_clean_texts_left_alone(spark):
    rng = random.Random(2)
    item = "The quick brown fox jumps over the lazy dog while seventeen geese watch from the river bank, amused."
    edited = list(item)
    for at in rng.sample(range(len(item)), int(len(item) * decontaminate.ERROR_RATE)):
        edited[at] = "#"
    docs = documents(spark, [(1, f"before\n{item.upper()} after"), (2, "x " * 50 + "".join(edited)), (3, "a clean text"),
                             (4, None), (5, item[:50]), (6, item), (6, item)])
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.start, r.end) for r in decontaminate.contaminated_passages(docs, items).collect()}
    assert set(found) == {(d, i) for d in (1, 2, 6) for i in (7, 10)}
    assert found[1, 7] == (0, 7, 7 + len(item)) and 0 < found[2, 7][0] <= len(item) * decontaminate.ERROR_RATE
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5]
    assert decontaminate.contaminated_passages(docs, items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    # Questions and texts made up for the test.
    docs = documents(spark, [(1, "Quiz: who wrote\nHamlet? Nobody knew."), (2, "Who wrote Hamlets? Who wrot Hamlet?"),
                             (3, "问题:水的沸点是多少度呢"), (4, "a concatenation of 12+23 parts"), (5, "The cat. A cat"), (6, None)])
    items = spark.createDataFrame([(1, " Who wrote Hamlet? "), (2, "沸点是多少"), (3, "cat"), (4, "2+2"), (5, " "), (6, "")],
                                  "item_id bigint, text string")
    found = {tuple(r) for r in decontaminate.contaminated_passages(docs, items).collect()}
    assert found == {(1, 1, 0, 6, 23), (3, 2, 0, 5, 10), (5, 3, 0, 4, 7)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [2, 4, 6]


def test_bit_parallel_distance_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=k)) for k in (rng.randint(1, 9), rng.randint(0, 14)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
        pattern = decontaminate.Pattern(item, len(item))
        assert pattern._nearest_end(pattern.forward, text)[0] == min(row)


def test_page_text_is_the_article_alone():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="wrap"><div class="story"><h1>Head&amp;line</h1><p>First,&nbsp;long, <b>bo</b>ld   text.<p>Second&#33;
      <form><input value=1>Search</form></div><aside><p>Side, bar, text</p></aside>
      <div id="comments"><p>I, for, one, agree, with, this</p></div></div><script>var a="</p>";</script><footer>Foot</footer>"""
    assert html_text.main_text(page) == "Head&line First, long, bold text. Second!"
    assert html_text.main_text("<article><p>Short.</article><div class=ad>Buy, now, cheap, today</div>") == "Short."
    for empty in ("", None, "<nav>menu</nav>", "<![if x]>", "<div>" * 5000):
        assert html_text.main_text(empty) == ""


# Pages made up for the tests.
TEXT = "<p>A first paragraph, with commas, and words.</p><p>A second one, no longer, than that.</p>"


@pytest.mark.parametrize("page", [
    "<article class='card promo'><p>Buy, buy, buy now, and save, today, a lot, of money, for all.</p></article><article>{}</article>",
    "<main>{}<div class=tools><a href=1>Print</a> <a href=2>Send</a></div></main>",
    "<main><ul><li><a href=1>One, two</a></li><li><a href=2>Three</a></li></ul>{}</main>",
    "<main>{}<div class='reader-voices'><div class=v><b class=user>Kim</b><p>So true, thanks.</p></div>"
    "<div class=v><b class=user>Lee</b><p>No, never, not once.</p></div></div></main>",
    "<main class='with-sidebar'><div>{}</div><section class=responses><p>Me too, always.</p></section></main>",
    "<main><div><section>{}</section></div></main><article hidden><p>Gone, gone, gone, gone, gone, gone.</p></article>",
])
def test_text_is_kept_without_what_surrounds_it(page):
    want = " ".join(re.sub("<[^>]+>", " ", TEXT).split())
    assert html_text.main_text(page.format(TEXT)) == want


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        found = html_text.main_text("<ul><li>a, b" * depth + TEXT)
        assert found.count("a, b") == depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(20_000) < 60 * max(seconds(2000), 0.01)


@pytest.mark.parametrize("text,labels", [
    ("Creative Commons Attribution-ShareAlike 4.0", {"cc-by-sa"}),
    ("Creative Commons Attribution-NonComercial", {"cc-by-nc"}),
    ("Creative Commons Atribution 4.0", {"cc-by"}),
    ("Released under the GNU General Public License v3", {"gpl"}),
    ("the GNU Lesser General Public License, all rights reserved", {"lgpl"}),
    ("All rights reserved. The commons is creative.", set()),
])
def test_the_longest_notice_names_the_license(text, labels):
    scanner = licenses.Scanner(tuple(licenses.NOTICES.items()), tuple(licenses.EXACT_PHRASES.items()))
    assert {m["label"] for m in scanner.scan(text.encode())[1]} == labels


def test_license_phrases_and_misspelled_notices(spark):
    docs = documents(spark, [(1, "x Under the MIT-License. cc by nc by nc, y"), (2, "released undr the mit licence"),
                             (3, None), (4, "CC BY NC CC BY NC"), (5, "mit license")])
    rows = {r.doc_id: r for r in licenses.license_summary(docs).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word) == (11, 2, 1, 5)
    assert rows[1].base_labels == "cc-by-nc,mit" and rows[1].score == 1.0
    assert rows[2].n_base == 0 and rows[2].labels == "mit" and 0.8 < rows[2].score < 1
    assert (rows[3].n_words, rows[3].first_word, rows[3].labels, rows[3].score) == (0, None, "", 0.0)
    assert (rows[4].n_base, rows[4].last_word) == (2, 3) and rows[5].labels == ""


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else True,
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_fixed_formats_equal_a_plain_search_and_redaction_removes_them(spark):
    rng = random.Random(3)
    parts = ["a@b.c", "@", "x.y", ".", "1", "12", "256", "+1 ", "+", "(", "4111 1111 1111 1111", "-", " ", "é", "😀",
             "user", "0", "1.2.3.4", "00012"]  # made-up contact data
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(500)] + [(-1, None), (-2, "1" * 5000)]
    model = pii.train_span_model(spark)
    for row in pii.find_personal_data(documents(spark, rows), model=model).collect():
        text = dict(rows)[row.doc_id] or ""
        want = sorted((m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(FORMATS.items())
                      for m in re.finditer(p, text) if _valid(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in row.base] == [(a, k, b) for a, _, k, b in want], text
    made_up = 'Mail a@b.co, token = "0123456789abcdef0123456789abcdef" é +1 (017) 555-7713. commit 12'
    out = pii.redact(documents(spark, [(1, made_up), (2, None), (3, "")]), model=model).collect()
    assert [r.text for r in out] == ['Mail [EMAIL], token = "[SECRET]" é [PHONE]. commit 12', None, ""]


def test_added_spans_are_found_in_four_languages_and_thresholds_are_calibrated(spark):
    # Credentials, accounts and numbers are made up for the test.
    cases = ["passwort: geheim77x", "contraseña = Zorro2019x", "access key AKQ7ZL2M4N8RT3VW5XYB", "commit 0123456789abcdef0123456789abcdef",
             "social security number 123-45-6789", "iban DE89370400440532013000", "isbn 9783161484100", "password: required",
             "Telefonnummer: 030 1234 5678", "téléphone : 01 23 45 67 89", "part 555 123 4567"]
    model = pii.train_span_model(spark)
    rows = sorted(pii.find_personal_data(documents(spark, list(enumerate(cases))), model=model).collect())
    assert [[s.kind for s in r.spans] for r in rows] == [
        ["secret"], ["secret"], ["secret"], [], ["account"], ["account"], [], [], ["local_phone"], ["local_phone"], []]
    assert min(model.precision.values()) >= pii.PRECISION and min(model.recall.values()) > 0.85


def test_redaction_keeps_all_other_text_of_long_documents(spark):
    text = "".join(f"é{'x' * (i % 50)} u{i}@b.co, " for i in range(3000)) + "y" * 10_000 + " 10.0.0.1"
    want = re.sub(r"10\.0\.0\.1", "[IP]", re.sub(r"u[0-9]+@b\.co", "[EMAIL]", text))
    assert pii.redact(documents(spark, [(1, text)])).first().text == want


def test_quality_counts_equal_plain_counts():
    texts = [t or "" for _, t in odd_texts()] + ["a b c d e\na b c d e\n#x\n#x \n", "a b c d e f a b c d e"]
    for text, counts in zip(texts, quality.statistics(texts)[0].tolist()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert counts == [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(repeated)]


def test_trees_learn_and_keep_their_constraint():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(int)
    trees = train(x[:2000], y[:2000], monotone={0: -1})
    assert ((trees.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)])
    assert (np.diff(trees.scores(line)) <= 1e-12).all()


def test_junk_is_dropped_and_good_documents_stay(spark):
    rng = random.Random(4)
    good = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))) for i in range(200)]
    junk = [(1000 + i, " ".join("".join(rng.choices("abcdefgh", k=5)) + "###" for _ in range(60))) for i in range(100)]
    docs = documents(spark, good + junk + [(5000, None), (5001, "too short")])
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in junk] + [(5000, None)],
                                   "doc_id bigint, quality int")
    kept = quality.keep_good_documents(docs, quality.fit_quality_model(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in good]
    unlabelled = quality.judge_quality(docs, quality.fit_quality_model(docs, labels.limit(0)))
    assert {r.doc_id for r in unlabelled.where("not kept").collect()} == {5000, 5001}


def test_digest_of_a_text_without_personal_data(spark):
    row = pii.personal_data_summary(documents(spark, [(1, None)])).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == ""
