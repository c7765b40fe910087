"""Fingerprints of documents from closed syncmers.

A text's words are hashed, and so is every run of ``INNER`` words within a run
of ``OUTER`` words. The outer run is an anchor if its smallest inner hash lies
at either edge. That depends on the run's own words alone, so an edit moves no
anchor beyond its reach, and equal passages have equal anchors at equal
distances. Scripts written without spaces are read by letters instead of words.

The fingerprint keeps the smallest anchor hashes of a text. Two fingerprints
estimate how many anchors their texts share. All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soakrun.llm.names import free_name

OUTER, INNER = 5, 2
#: Letters of scripts written without spaces; each is a unit of its own.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
#: Anchors in a fingerprint, of 8 hexadecimal digits each.
KEPT = 64
DIGITS = 8


def units(text: Column) -> Column:
    """The words of a text, and the letters of scripts without spaces."""
    # Texts without such letters have the same units by the quicker pattern.
    letters = F.split(text, rf"[\s]+|(?<={UNSPACED})|(?={UNSPACED})")
    parts = F.when(text.rlike(UNSPACED), letters).otherwise(F.split(text, r"[\s]+"))
    return F.filter(parts, lambda w: w != "")


def with_anchors(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the anchors of column ``text`` as structs of ``position``
    (in units, from 0) and ``hash``, in order. A text of fewer than ``OUTER``
    units is one anchor as a whole; an empty or null text has none."""
    words, pairs = free_name(texts, "_units"), free_name(texts, "_inner")
    inner, size = F.col(pairs), F.size(pairs)
    span = OUTER - INNER

    def at(i: Column, step: int) -> Column:
        return F.get(inner, i + step)

    def chosen(i: Column) -> Column:
        middle = F.least(*[at(i, j) for j in range(1, span)])
        return (at(i, 0) <= middle) | (at(i, span) <= middle)

    starts = F.when(
        size > span, F.filter(F.sequence(F.lit(0), size - span - 1), chosen)
    ).otherwise(F.array().cast("array<int>"))
    anchors = F.transform(
        starts,
        lambda i: F.struct(
            i.alias("position"),
            F.xxhash64(*[at(i, j) for j in range(0, span + 1)]).alias("hash"),
        ),
    )
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(text).alias("hash")))
    return (
        texts.withColumn(words, units(F.coalesce(F.col(text), F.lit(""))))
        .withColumn(words, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(
            pairs,
            F.zip_with(
                words,
                F.slice(words, INNER, F.greatest(F.size(words), F.lit(1))),
                lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)),
            ),
        )
        .withColumn(pairs, F.filter(pairs, lambda h: h.isNotNull()))
        .withColumn(
            name,
            F.when(size > span, anchors)
            .when(F.length(F.coalesce(F.col(text), F.lit(""))) > 0, whole)
            .otherwise(F.array().cast("array<struct<position:int,hash:bigint>>")),
        )
        .drop(words, pairs)
    )


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the smallest ``KEPT`` anchor hashes of column ``text`` in
    hexadecimal, in order. Equal texts have equal fingerprints; the fingerprint
    of an empty or null text is empty."""
    anchors = free_name(texts, "_anchors")
    found = with_anchors(texts, text, anchors)
    codes = F.transform(
        anchors, lambda a: F.lower(F.substring(F.lpad(F.hex(a["hash"]), 16, "0"), 1, DIGITS))
    )
    smallest = F.slice(F.sort_array(F.array_distinct(codes)), 1, KEPT)
    return found.withColumn(name, F.array_join(smallest, "")).drop(anchors)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of anchors common to two fingerprints' texts, 0 to 1:
    of the smallest anchors of both together, those that both hold. Two empty
    fingerprints are alike."""
    codes = [F.regexp_extract_all(x, F.lit(f".{{{DIGITS}}}"), F.lit(0)) for x in (one, other)]
    both = F.slice(F.sort_array(F.array_union(*codes)), 1, KEPT)
    shared = F.size(F.array_intersect(both, F.array_intersect(*codes)))
    return F.when(one == other, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def shared_passages(pairs: DataFrame, one: str, other: str, least: int = 2) -> DataFrame:
    """Where the texts in columns ``one`` and ``other`` of each row agree.

    Anchors of both are joined on their hash and grouped by the difference of
    their positions, which is the same throughout a shared passage. A row for
    each difference with at least ``least`` anchors: the columns of ``pairs``
    without the texts, ``shift`` (position in ``other`` less that in ``one``),
    ``anchors``, and ``first`` and ``last``, the positions in ``one`` of the
    outermost anchors. The other columns must tell the pairs apart.
    """
    keys = [c for c in pairs.columns if c not in (one, other)]

    def anchors(text: str, position: str) -> DataFrame:
        found = with_anchors(pairs.select(*keys, text), text, "_anchors")
        # A plain explode would have Spark filter by the anchors first and work
        # them out anew for every word. Nulls find no match below.
        found = found.select(*keys, F.explode_outer("_anchors").alias("_anchor"))
        return found.select(*keys, F.col("_anchor.hash").alias("_hash"), F.col("_anchor.position").alias(position))

    ours, theirs = anchors(one, "_one").alias("a"), anchors(other, "_other").alias("b")
    same = F.col("a._hash") == F.col("b._hash")
    for key in keys:
        same &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    shift = (F.col("_other") - F.col("_one")).alias("shift")
    return (
        ours.join(theirs, same)
        .groupBy(*[F.col(f"a.{key}") for key in keys], shift)
        .agg(F.count("*").alias("anchors"), F.min("_one").alias("first"), F.max("_one").alias("last"))
        .where(F.col("anchors") >= least)
    )
