"""Odd documents, made up for the tests: nulls, empty and long texts, repeats, clashing columns."""

import random

TEXT_COLUMNS = "doc_id bigint, text string, score double, fp string, `first` string, size string"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(count))


def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    passage = words(rng, 90)
    rows = [(i, f"{words(rng, rng.randint(0, 50))} {passage} {words(rng, rng.randint(0, 50))}") for i in range(20)]
    long = words(rng, 20_000)
    return rows + [(30, None), (31, ""), (32, " \n\t "), (33, "x" * 900), (34, "ab " * 300), (35, long),
                   (36, rows[3][1]), (36, rows[3][1]), (None, rows[4][1]), (38, "one two"), (39, "日本語 😀 + é")]


def documents(spark, rows=None):
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, 1.0, "x", "y", "z") for i, t in rows], TEXT_COLUMNS)
