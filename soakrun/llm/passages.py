"""Cut lines and passages that an earlier document already holds.

Every text is cut into units: lines, and within lines the stretches between
sentence ends and capitalised words, so that a passage has the same units
wherever it was pasted. Units and whole lines are normalised and hashed, the
hashes are grouped over all documents, and the first occurrence of each (by
document id, then place) is kept. Every later copy of a whole line is cut. Of
other repeated units, runs of at least ``LEAST_WORDS`` words are cut; a short
phrase that happens to recur within a line stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from soakrun.llm.names import free_name
from soakrun.session import written
from soakrun.sources.tables import table

LEAST_WORDS = 25
#: Shorter units are compared together with the words that follow them.
UNIT_WORDS = 3
_BOUNDARY = re.compile(r"[\n。！？]|\s(?:(?<=[.!?]\s)|(?=[A-ZÀ-ÖØ-Þ]))")
#: Letters of scripts written without spaces; each counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_LETTER, _WORD = re.compile(f"[{_UNSPACED}]"), re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def _digest(words: list[str], mark: str = "") -> int:
    return xxhash.xxh3_64_intdigest((mark + " ".join(words)).encode("utf-8", "replace")) - (1 << 63)


def _units(text: str) -> tuple[list[int], list[list[str]], list[int]]:
    """Where each unit of ``text`` starts, its words, and the first unit of each
    line, with the number of units at the end. White space and case don't count."""
    starts, words, lines, start, fresh = [], [], [], 0, True
    for end in [*(m.end() for m in _BOUNDARY.finditer(text)), len(text)]:
        unit = text[start:end].lower()
        found = _WORD.findall(unit) if not unit.isascii() and _LETTER.search(unit) else unit.split()
        if found:
            if fresh:
                lines.append(len(starts))
            starts.append(start)
            words.append(found)
            start, fresh = end, False
        fresh = fresh or text[end - 1 : end] == "\n"
    return starts, words, [*lines, len(starts)]


def _followed(words: list[list[str]], at: int) -> tuple[list[str], int]:
    """The words of a unit, if short with the next ones up to ``UNIT_WORDS``, and
    the first unit that these don't hold as a whole."""
    found, end = words[at], at + 1
    while len(found) < UNIT_WORDS and end < len(words):
        more = words[end][: UNIT_WORDS - len(found)]
        found = found + more
        if len(more) < len(words[end]):
            break
        end += 1
    return found, end


def cut_digests(text: str) -> tuple[list[int], list[int]]:
    """Digests of the units and whole lines of ``text``, and their places: twice
    a unit's number, and one more for the line that starts with it."""
    _, words, lines = _units(text)
    digests = [_digest(_followed(words, i)[0]) for i in range(len(words))]
    whole = [_digest([w for u in words[a:b] for w in u], "\n") for a, b in zip(lines, lines[1:], strict=False)]
    return digests + whole, [*range(0, 2 * len(words), 2), *(2 * a + 1 for a in lines[:-1])]


def repeated_spans(text: str, repeated: Iterable[int], least_words: int) -> list[tuple[int, int]]:
    """Spans of ``text`` (code points, end exclusive) to cut, given the places
    of its units and lines that occur earlier."""
    starts, words, lines = _units(text)
    ends = dict(zip(lines, lines[1:], strict=False))
    again, gone = set(), set()
    for place in repeated:
        at = place // 2
        if place % 2:
            gone.update(range(at, ends[at]))
        else:
            again.update(range(at, _followed(words, at)[1]))
    again |= gone
    at = 0
    while at < len(starts):
        end = at
        while end in again:
            end += 1
        if sum(map(len, words[at:end])) >= least_words:
            gone.update(range(at, end))
        at = end + 1
    spans, bounds = [], [*starts, len(text)]
    for at in sorted(gone):
        if spans and spans[-1][1] == bounds[at]:
            spans[-1] = (spans[-1][0], bounds[at + 1])
        else:
            spans.append((bounds[at], bounds[at + 1]))
    return spans


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, least_words: int = LEAST_WORDS
) -> DataFrame:
    """``documents`` without lines and passages that occur earlier, and ``removed_spans``:
    where in the original text they stood (code points from 0, end exclusive).

    Rows with equal id and text count as one document, and each keeps what that
    document keeps. A null text stays null; a text may become empty, its row
    stays. A column named ``removed_spans`` is replaced.
    """
    given = documents.drop("removed_spans")
    key, repeats = free_name(given, "_doc"), free_name(given, "_units")
    keyed = given.withColumn(key, F.xxhash64("doc_id", "text"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                cut = [cut_digests(t or "") for t in part.column("text").to_pylist()]
                row = np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut])
                yield pa.RecordBatch.from_pydict(
                    {
                        "digest": pa.array([d for c in cut for d in c[0]], pa.int64()),
                        "doc_id": part.column("doc_id").take(pa.array(row, pa.int64())),
                        "_doc": part.column("_doc").take(pa.array(row, pa.int64())),
                        "unit": pa.array([i for c in cut for i in c[1]], pa.int32()),
                    }
                )

    found = keyed.select("doc_id", F.col(key).alias("_doc"), "text").mapInArrow(
        units, f"digest long, doc_id {kind}, _doc long, unit int"
    )
    place = F.struct("doc_id", "_doc", "unit")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Written first, so that the join below can split a digest that holds a
    # large share of all units.
    firsts = written(spark, first.where("first != last").select("digest", "first"), "first-units")
    again = (
        found.join(firsts, "digest")
        .where(place != F.col("first"))
        .groupBy(F.col("_doc").alias(key))
        .agg(F.collect_set("unit").alias(repeats))
    )
    columns = given.columns
    joined = keyed.join(again, key, "left").select(*columns, repeats)
    text_at = columns.index("text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), []
            for i, repeated in enumerate(batch.column(repeats).to_pylist()):
                spans.append(repeated_spans(texts[i], repeated, least_words) if repeated else [])
                at, kept = 0, []
                for start, end in spans[-1]:
                    kept.append(texts[i][at:start])
                    at = end
                if kept:
                    texts[i] = "".join(kept) + texts[i][at:]
            out = batch.select(columns).set_column(text_at, "text", pa.array(texts, pa.string()))
            rows = [[{"start": a, "end": b} for a, b in s] for s in spans]
            yield out.append_column("removed_spans", pa.array(rows, SPANS))

    span = StructType().add("start", IntegerType()).add("end", IntegerType())
    schema = documents.select(*columns).schema.add("removed_spans", ArrayType(span))
    return joined.mapInArrow(cut, schema)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and what was cut."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeated_passages(spark, documents)
