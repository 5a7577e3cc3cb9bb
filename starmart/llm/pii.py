"""Personal data: fixed formats, and further spans proposed broadly and judged by boosted trees.

Four formats are always found by rule. On top, generators with a high recall
propose secrets, account numbers and telephone numbers without a country
code; proposals may overlap. Boosted trees judge each by its format and the
words before it, and a threshold per kind, set for precision on phrases that
the trees did not see, selects what is redacted. All of it runs as SQL
expressions, whose work grows with the text and the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.boosted_trees import BoostedTrees, train

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "account", "local_phone")
SPANS = "array<struct<start:bigint,end:bigint,kind:string,value:string>>"

# A format may start where the last match ended or where its first run of
# characters begins: starting inside that run could not match either. The
# possessive quantifiers never need to give anything back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# What the generators propose.
SECRET = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,40}[0-9])[A-Za-z0-9_+/-]{16,}+"
PASSWORD = (r"(?<=[:=\"'\x20])(?<=(?i:passwor[dt]|passwd|contraseña|mot\x20de\x20passe)\x20{0,2}[:=]\x20{0,2}[\"']?)"
            r"[^\s\"']{6,}+")
ACCOUNT = r"(?<![0-9A-Za-z])[0-9](?:[\x20-]?+[0-9]){8,33}+(?![A-Za-z])"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?![0-9A-Za-z])"
LOCAL_PHONE = (r"(?<![0-9+])(?:\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,4}|0[1-9](?:[\x20.-][0-9]{2}){4})"
               r"(?![0-9])")

CONTEXT_CHARS = 24
# Words before a span that speak for or against it, in English, German, Spanish and French.
CONTEXT_WORDS = (
    r"(?i)token|secret|passw|api.?key|access key|credential|bearer|schlüssel|contraseña|clave|mot de passe|jeton|clé",
    r"(?i)account|card|iban|konto|cuenta|compte|social security|ssn|tarjeta|carte",
    r"(?i)phone|tel\b|tel\.|call|fax|mobil|telefon|rufnummer|teléfono|llame|móvil|téléphone|appele",
    r"(?i)commit|sha|md5|hash|checksum|prüfsumme|suma de|somme de|isbn|order|part|version|revision|bestell|artikel|pedido"
    r"|pieza|commande|pièce",
    r"[=:]\s*[\"']?$",
)
# Phrases before made-up examples: those that announce a span of the kind, and others. The last of each says nothing.
PHRASES = {
    "secret": (("token = \"", "api_key=", "password: ", "Passwort: ", "contraseña = ", "mot de passe : ", "clave secreta: ",
                "jeton : ", "API-Schlüssel: ", "secret = '", "Bearer ", "the access key ", "credentials \"", "it is "),
               ("commit ", "sha ", "md5 hash ", "checksum: ", "Prüfsumme ", "suma de control ", "somme de contrôle ",
                "see ", "siehe ", "ver ", "voir ", "version ", "it is ")),
    "account": (("account ", "card number ", "iban: ", "Konto ", "Kontonummer: ", "cuenta ", "número de cuenta: ", "compte ",
                 "numéro de compte : ", "social security number ", "SSN: ", "it is "),
                ("isbn ", "order ", "Bestellung ", "pedido ", "commande ", "part ", "Artikel ", "the ", "und ", "de ", "le ",
                 "it is ")),
    "local_phone": (("phone ", "tel. ", "call us: ", "fax: ", "mobile ", "Telefonnummer: ", "Rufnummer ", "teléfono: ",
                     "llame al ", "téléphone : ", "appelez le ", "móvil ", "it is "),
                    ("part ", "order ", "Artikel ", "pieza ", "pièce ", "the ", "of ", "between ", "zwischen ", "entre ", "it is ")),
}
EXAMPLES = 6000
PRECISION = 0.98
FOLDS = 4
# Values that a running total takes at a time, and code points of a text's parts.
BLOCK = 128
PART_CHARS = 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number what ``combine`` (a sum or a maximum) makes of it and all before it.

    Arrays grow by copying, so they only grow within blocks and by one value per block.
    """
    def extend(totals: Column, value: Column) -> Column:
        following = combine(F.get(totals, F.size(totals) - 1), value)
        return F.concat(totals, F.array(F.when(F.size(totals) == 0, value).otherwise(following))).cast("array<bigint>")

    none = F.array().cast("array<bigint>")

    def joined(blocks: Column) -> Column:
        lasts = F.aggregate(blocks, none, lambda totals, b: extend(totals, F.get(b, F.size(b) - 1)))
        return _let(lasts, lambda before: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(
            F.transform(b, lambda v: combine(F.get(before, i - 1), v))))))

    return _let(values, lambda all_values: _let(
        F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(all_values) - 1) / BLOCK), F.lit(0)).cast("int")),
                    lambda i: F.aggregate(F.slice(all_values, i * BLOCK + 1, BLOCK), none, extend)), joined))


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))


def _between(parts: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, without counting through all that stands before."""
    first = F.floor(start / PART_CHARS).cast("int")
    own = F.slice(parts, first + 1, F.floor(end / PART_CHARS).cast("int") - first + 1)
    return F.substring(F.array_join(own, ""), (start % PART_CHARS + 1).cast("int"), (end - start).cast("int"))


def _find(text: Column, kind: str, pattern: str, *signs: str) -> Column:
    """All matches, left to right, with their places in code points.

    The text between the matches gives their places. Only texts with one of the
    ``signs``, any of which every match or what announces it holds, are searched;
    without signs those with a digit.
    """
    steps = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
        lambda match, gap: F.struct(F.length(gap).cast("bigint").alias("gap"), F.length(match).cast("bigint").alias("size"),
                                    match.alias("value"))))

    def placed(steps: Column) -> Column:
        ends = _running(F.transform(steps, lambda s: s["gap"] + s["size"]), lambda a, b: a + b)
        return F.zip_with(steps, ends, lambda s, end: F.struct(
            (end - s["size"]).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))).cast(SPANS)

    none = F.array().cast(SPANS)
    present = reduce(or_, map(text.contains, signs)) if signs else F.regexp_like(text, F.lit("[0-9]"))
    return F.when(present, _let(steps, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the four fixed formats by kind; matches that fail their check are dropped."""

    def has_digits(value: Column, low: int, high: int) -> Column:
        return F.length(_digits(value)).between(low, high)

    return {
        "email": _find(text, "email", EMAIL, "@"),
        "ip": F.filter(_find(text, "ip", IP, "."), lambda s: F.regexp_like(
            s["value"], F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))),
        "card": F.filter(_find(text, "card", CARD), lambda s: has_digits(s["value"], 14, 19)
                         & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(_find(text, "phone", PHONE, "+"), lambda s: has_digits(s["value"], 10, 15)),
    }


def _features(kind: Column, value: Column, before: Column) -> Column:
    """Format and context of a proposed span as an array of numbers."""
    size = F.length(value)

    def share(drop: str) -> Column:
        return F.length(F.regexp_replace(value, drop, "")) / size

    return F.array(
        F.array_position(F.array(*map(F.lit, ADDED_KINDS)), kind).cast("double"), size.cast("double"),
        share("[^0-9]"), share("[^A-Z]"), share("[A-Za-z0-9]"),
        # Switches between letters and digits: many in random strings, few in words and dates.
        F.length(F.regexp_replace(value, "[0-9]+|[A-Za-z]+", "x")) / size,
        F.regexp_like(value, F.lit("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$")).cast("double"),
        *[F.regexp_like(before, F.lit(words)).cast("double") for words in CONTEXT_WORDS])


@dataclass
class SpanModel:
    """Trees and a threshold per kind, with its precision and recall on phrases that the trees did not see."""

    trees: BoostedTrees
    thresholds: dict[str, float]
    precision: dict[str, float]
    recall: dict[str, float]


def _examples(spark: SparkSession) -> DataFrame:
    """Labelled spans in the formats of secrets, accounts and telephone numbers and of what looks like them.

    All values are made up from hashes of the row number. ``phrase`` numbers the words before a span.
    """
    key = F.md5(F.col("id").cast("string"))
    number = F.translate(F.concat(key, F.md5(key)), "abcdef", "012345")
    mixed = F.regexp_replace(F.base64(F.unhex(F.concat(key, key))), "[+/=]", "")

    letters = F.translate(F.substring(key, 1, 6), "0123456789", "ghijklmnop")

    def digits(*sizes: int, by: str = " ") -> Column:
        return F.concat_ws(by, *[F.substring(number, 1 + sum(sizes[:i]), size) for i, size in enumerate(sizes)])

    def text(*parts: str | Column) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    iban, groups = text("DE", digits(20)), [digits(16), digits(4, 4, 4, 4), digits(10)]
    phones = [text("(", digits(3), ") ", digits(3, 4, by="-")), digits(3, 3, 4, by="-"), text("0", digits(2, 4, 4)),
              text("01 ", digits(2, 2, 2, 2)), text("0", digits(3, by=""), "/", digits(3, 4))]
    announced = {kind: phrases[0][:-1] for kind, phrases in PHRASES.items()}
    cases = [
        ("secret", 1, PHRASES["secret"][0], [key, F.substring(mixed, 1, 36), text("AK", F.upper(F.substring(mixed, 1, 18))),
                                             text(F.substring(mixed, 1, 7), digits(2), "!"), text(letters, digits(2), "x"),
                                             text(F.initcap(letters), digits(4))]),
        ("secret", 0, PHRASES["secret"][1], [key, text("release-notes-", digits(4), "-overview"), F.lit("required"),
                                             text(digits(4, 2, by="/"), "/announcement"), F.lit("vergessen")]),
        ("account", 1, PHRASES["account"][0], [*groups, digits(3, 2, 4, by="-"), iban, text("FR", digits(2, 4, 4, 4, 4))]),
        ("account", 0, PHRASES["account"][1], [*groups, digits(3, 3, 3), digits(4, 2, 2, 4, by="-")]),
        ("local_phone", 1, PHRASES["local_phone"][0], phones),
        ("local_phone", 0, PHRASES["local_phone"][1], phones),
        # Words that follow an announcement in plain sentences.
        ("secret", 0, announced["secret"], [F.lit("required"), F.lit("vergessen"), F.lit("obligatoria."), F.lit("incorrect!")]),
        # Spans that belong to another kind.
        ("secret", 0, announced["account"], [iban, digits(16)]),
        ("account", 0, announced["local_phone"], [phones[1], phones[2], phones[3], digits(10)]),
        ("local_phone", 0, announced["account"], [phones[1], phones[2]]),
    ]
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), F.array(*values).alias("values"),
                              F.array(*map(F.lit, phrases)).alias("phrases")) for kind, label, phrases, values in cases])
    each = sum(len(values) * len(phrases) for _, _, phrases, values in cases)
    return (spark.range(EXAMPLES // each).select("id", F.inline(rows))
            .select("id", "kind", "label", "phrases", F.explode("values").alias("value"))
            .select("id", "kind", "label", "value", F.posexplode("phrases").alias("phrase", "before")))


def train_span_model(spark: SparkSession) -> SpanModel:
    """Fit the trees to ``EXAMPLES`` spans at most.

    Each kind's threshold is the lowest that reaches ``PRECISION`` when every phrase
    is judged by trees that were fitted without it.
    """
    rows = sorted(_examples(spark).select("kind", "label", "phrase", "id", _features(
        F.col("kind"), F.col("value"), F.col("before")).alias("features")).collect())
    features, labels = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    fold, kinds = np.array([r["phrase"] % FOLDS for r in rows]), np.array([r["kind"] for r in rows])
    unseen = np.zeros(len(rows))
    for held in range(FOLDS):
        unseen[fold == held] = train(features[fold != held], labels[fold != held], trees=25).scores(features[fold == held])
    model = SpanModel(train(features, labels, trees=25), {}, {}, {})
    for kind in ADDED_KINDS:
        own, scores = labels[kinds == kind], unseen[kinds == kind]
        # Without a threshold that is precise enough, the kind is never chosen.
        least = next((t for t in np.linspace(0.02, 0.98, 97) if (scores >= t).any() and own[scores >= t].mean() >= PRECISION), 1.1)
        chosen = scores >= least
        model.thresholds[kind] = float(least)
        model.precision[kind] = float(own[chosen].mean()) if chosen.any() else 0.0
        model.recall[kind] = float(chosen[own == 1].mean())
    return model


def added_spans(text: Column, model: SpanModel) -> Column:
    """Proposed spans that the trees score at or above their kind's threshold."""
    proposed = F.concat(_find(text, "secret", SECRET),
                        _find(text, "secret", PASSWORD, "assw", "ASSW", "ontrase", "ONTRASE", "ot de passe", "OT DE PASSE"),
                        _find(text, "account", ACCOUNT),
                        _find(text, "account", IBAN),
                        _find(text, "local_phone", LOCAL_PHONE))

    def judged(span: Column, parts: Column) -> Column:
        before = _between(parts, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        return F.struct(span.alias("span"), _features(span["kind"], span["value"], before).alias("f"))

    def chosen(item: Column) -> Column:
        count = 7 + len(CONTEXT_WORDS)
        threshold = F.lit(2.0)
        for kind, least in model.thresholds.items():
            threshold = F.when(item["span"]["kind"] == kind, F.lit(least)).otherwise(threshold)
        return model.trees.score_column([item["f"][i] for i in range(count)]) >= threshold

    items = _let(proposed, lambda found: _let(F.when(F.size(found) > 0, _parts(text)), lambda parts: F.transform(
        found, lambda span: judged(span, parts))))
    return F.transform(F.filter(items, chosen), lambda item: item["span"])


def _in_order(spans: Column) -> Column:
    """By start, then by kind in the order of the kinds' lists; a span found twice counts once."""
    kinds = F.array(*map(F.lit, BASE_KINDS + ADDED_KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s.alias("span")))
    return _let(F.transform(F.array_sort(keyed), lambda s: s["span"]), lambda found: F.filter(
        found, lambda s, i: (i == 0) | (s != F.get(found, i - 1))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       model: SpanModel | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``base`` (spans of the fixed formats) and ``spans`` (all).

    A span has start and end in code points (end exclusive), kind and value. A
    null text counts as empty and has none.
    """
    model = model or train_span_model(docs.sparkSession)
    text = F.col("_text")
    found = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return (found.select(id_col, F.concat(*base_spans(text).values()).alias("_base"), added_spans(text, model).alias("_added"))
            .select(id_col, _in_order(F.col("_base")).alias("base"),
                    _in_order(F.concat("_base", "_added")).alias("spans")))


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Counts per fixed format, a digest of their spans and the list of all spans."""
    found = find_personal_data(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", model: SpanModel | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans become one.

    Null texts stay null. All other columns stay as they are.
    """
    model = model or train_span_model(docs.sparkSession)
    text = F.col(text_col)
    spans = _in_order(F.concat(*base_spans(text).values(), added_spans(text, model)))

    def replaced(found: Column, reach: Column, parts: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            at = F.when(i == 0, F.lit(0).cast("bigint")).otherwise(F.get(reach, i - 1))
            return F.when(span["start"] < at, F.lit("")).otherwise(F.concat(
                _between(parts, at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]")))

        rest = _between(parts, F.get(reach, F.size(reach) - 1), F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(found, piece), ""), rest)

    redacted = _let(spans, lambda found: F.when(F.size(found) == 0, text).otherwise(
        _let(_running(F.transform(found, lambda s: s["end"]), F.greatest), lambda reach: _let(
            _parts(text), lambda parts: replaced(found, reach, parts)))))
    return docs.withColumn(text_col, redacted)
