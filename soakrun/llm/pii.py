"""Find and mask personal data in texts.

Regular expressions propose spans; checksums and number ranges confirm them
(Luhn for cards, mod-97 for bank accounts); words nearby move each span's
score. Everything runs as Spark SQL expressions. The patterns never go back
over what they have read, so their cost stays linear on very long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.names import free_name
from soakrun.sources.tables import table

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Kind: pattern of its candidates, a text part that every candidate holds,
#: score before context, and words nearby that make it likelier.
KINDS = {
    "email": (
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, "mail|contact|write",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|host|server|address"),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", None, 0.8, "card|visa|credit|paid"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile"),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", None, 0.9, "iban|bank|account"),
    "national_id": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.4, "ssn|social|security|passport"),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.1
#: Added kinds need this score; the base kinds are kept at any.
LEAST_SCORE = 0.5


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Whether an account number's letters and digits leave 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int")),
        F.lit(0),
        lambda r, d: (r * F.when(d > 9, 100).otherwise(10) + F.coalesce(d, F.lit(0))) % 97,
    )
    return rest == 1


def confirmed(kind: str, found: Column) -> Column:
    """Whether a candidate of ``kind`` passes its check."""
    digits = _digits(found)
    return {
        "email": F.lit(True),
        "ip": F.rlike(found, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
        "iban": _mod_97(found),
        "national_id": ~F.rlike(found, F.lit("^(?:000|666|9)|-00-|-0000$")),
    }[kind]


def spans_of(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind: leftmost candidates that don't overlap.

    Start and end count code points from 0, the end exclusive. What lies
    between the candidates and the candidates themselves give the places.
    """
    pattern, holds, score, words = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))

    def follow(seen: Column, step: Column) -> Column:
        begin = seen["end"] + F.length(step["between"])
        end = begin + F.length(step["found"])
        near = F.lower(
            F.concat_ws(
                " ",
                F.substring(step["between"], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS),
                F.substring(step["after"], 1, CONTEXT_CHARACTERS),
            )
        )
        worth = F.lit(score) + F.when(F.rlike(near, F.lit(words)), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            begin.alias("start"),
            F.lit(list(KINDS).index(kind)).alias("kind_no"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            worth.alias("score"),
        )
        keep = confirmed(kind, step["found"])
        if kind not in BASE_KINDS:
            keep &= worth >= LEAST_SCORE
        return F.struct(
            end.alias("end"),
            F.when(keep, F.concat(seen["spans"], F.array(span).cast(SPANS)))
            .otherwise(seen["spans"])
            .alias("spans"),
        )

    steps = F.transform(
        found,
        lambda f, i: F.struct(
            f.alias("found"), F.get(between, i).alias("between"), F.get(between, i + 1).alias("after")
        ),
    )
    spans = F.aggregate(steps, start, follow)["spans"]
    present = F.contains(text, F.lit(holds)) if holds else F.rlike(text, F.lit(pattern))
    return F.when(present, spans).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"


def find_personal_data(documents: DataFrame, name: str = "personal_data") -> DataFrame:
    """``documents`` with column ``name``: all spans, by start and kind.

    A null text has none. Spans of different kinds may overlap. A column of that
    name is replaced; others stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[spans_of(text, kind) for kind in KINDS])
    return documents.withColumn(name, F.sort_array(found))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in
    square brackets; of overlapping spans, the first names the whole stretch.
    A null text stays null."""
    name = free_name(documents, "personal_data")
    spans = F.col(name)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def follow(seen: Column, span: Column) -> Column:
        fresh = F.array(
            F.substring("text", seen["end"] + 1, span["start"] - seen["end"]),
            F.concat(F.lit("["), span["kind"], F.lit("]")),
        )
        return F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            F.when(span["start"] >= seen["end"], F.concat(seen["parts"], fresh))
            .otherwise(seen["parts"])
            .alias("parts"),
        )

    def finish(seen: Column) -> Column:
        rest = F.substring("text", seen["end"] + 1, F.length("text"))
        return F.concat(F.array_join(seen["parts"], ""), rest)

    masked = F.aggregate(spans, start, follow, finish)
    found = find_personal_data(documents, name)
    return found.withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    ).drop(name)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end of all spans; ``base_sha256`` is the digest
    of the same list for emails, ip addresses, cards and phones alone; ``score``
    is the highest score of a span."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("score"),
    )
