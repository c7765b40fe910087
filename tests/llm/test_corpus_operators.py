"""Corpus operators against brute force, exact round trips and held-out labels.

All rows are small and made up here, with nulls, empty texts, repeated rows and
columns whose names clash with the operators' own. Personal data is invented.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from conftest import duck
from frames import mismatches
from soakrun.llm import neardup, packing, passages, pii, rans, segmentation, syncmers, tokenfiles, topk, toxicity, urlrules
from soakrun.llm.tokens import default_tokenizer
from soakrun.session import run_dir

SCHEMA = "doc_id long, text string, score double, start long, _doc int"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = words(60, 1)
    rows = [(1, base), (2, base), (3, base + " end"), (4, "Short. One."), (5, None), (6, ""), (7, " \n\t "),
            (8, words(5000, 2)), (None, words(30, 3)), (9, "İx \x1c ΑΣ. 日本 it's <|endoftext|>"), (1, base)]
    return [(i, t, 0.5, 7, 1) for i, t in rows]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def encoded(text: str | None) -> bytes:
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], dtype="<u4").tobytes()


def test_packed_pieces_hold_every_id_once_without_padding(documents, texts):
    rows = packing.pack_documents(documents, default_tokenizer(), 256, with_ids=True).collect()
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] for r in rows)
    key = lambda r: (r["sequence_id"], r["offset"])
    for _, pieces in groupby(sorted(rows, key=key), key=lambda r: r["sequence_id"]):
        used = 0
        for r in pieces:
            assert r["offset"] == used
            used += r["length"]
        assert 0 < used <= 256 and used & (used - 1) == 0
    for doc in (5, 8, 9, None):
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in pieces) == encoded(next(t[1] for t in texts if t[0] == doc))


def test_token_files_give_back_all_ids_in_order(spark, documents, texts):
    folder = run_dir(spark, "test-corpus")
    tokenfiles.write_corpus(spark, documents, folder, default_tokenizer())
    rows = sorted(tokenfiles.read_corpus(spark, folder, with_ids=True).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == Counter((t[0], encoded(t[1])) for t in texts)
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()


def test_coded_blocks_decode_from_checkpoints_and_notice_damage():
    ids = np.random.default_rng(1).zipf(1.3, 700_000).clip(max=40_000).astype(np.uint32)
    shares = rans.FrequencyTable.from_counts(np.bincount(ids))
    block = rans.encode(ids, shares)
    every = rans.LANES * rans.CHECKPOINT_STEPS
    assert (rans.decode(block, shares) == ids).all()
    assert (rans.decode(block, shares, 1, 1) == ids[every : 2 * every]).all()
    assert len(rans.decode(rans.encode(ids[:0], shares), shares)) == 0
    with pytest.raises(ValueError):
        rans.decode(block[:-1] + b"x", shares)


def test_near_duplicates_match_all_pairs(spark, documents):
    found = {(r["doc_id"], r["component_id"], r["n_shingles"]) for r in neardup.near_duplicates(spark, documents).collect()}
    assert {(i, c) for i, c, _ in found if i and i < 8} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7)}
    assert (4, 4, 1) in found and (5, 5, 0) in found
    pick = random.Random(5)
    base, rows = words(80, 9).split(), []
    for i in range(300):
        copy = list(base)
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(80)] = f"w{pick.randrange(40)}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    root = list(range(300))
    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = neardup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["component_id"] for r in sorted(got)] == root


def test_repeated_passages_are_cut_once_and_short_phrases_stay(spark):
    passage = "Here it begins. " + words(60, 4).capitalize() + "."
    rows = [(1, f"Alpha beta gamma. {passage}"), (2, f"delta epsilon {passage} zeta"), (3, "Alpha beta gamma."), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in passages.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i]["text"] for i in (1, 3, 4, 5)} == {1: rows[0][1], 3: rows[2][1], 4: None, 5: ""}
    (span,) = got[2]["removed_spans"]
    assert rows[1][1][span["start"] : span["end"]].strip() == passage and got[2]["text"] == "delta epsilon zeta"


def without_repeats(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in sorted(passages.cut_repeated_passages(spark, docs).collect())]


def test_later_copies_of_whole_lines_are_cut_whatever_their_length(spark):
    got = without_repeats(spark, "one two\nShare this page. Now\nthree", "four\n share  this page. now\nfive six\nfour", "So: Share this page. Now")
    assert got == ["one two\nShare this page. Now\nthree", "four\nfive six\n", "So: Share this page. Now"]


def test_repeats_in_capitals_and_without_spaces_are_cut(spark):
    notice, chinese = words(40, 13).upper(), "".join(map(chr, range(0x4E00, 0x4E28))) + "。"
    got = without_repeats(spark, f"x y z. {notice}", f"one two three. {notice} Four", f"天地。{chinese}", f"人。{chinese}山")
    assert got == [f"x y z. {notice}", "one two three. Four", f"天地。{chinese}", "人。山"]


def test_personal_data_spans_follow_python_patterns(spark):
    text = ("é😀 write a.b@c.example.org_x@d.example, card 4111 1111 1111 1111 or 4111 1111 1111 1112, "
            "call +1 (312) 555-3490, host 10.0.0.255 not 10.0.0.256, iban GB82 WEST 1234 5698 7654 32, SSN 123-45-6789")
    rows = [(1, text), (2, None), (3, ""), (4, "9" * 20_000), (5, "a" * 50_000)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["personal_data"]] for r in found}
    assert spans == {2: [], 3: [], 4: [], 5: [], 1: [
        ("email", "a.b@c.example.org"), ("email", "_x@d.example"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (312) 555-3490"),
        ("ip", "10.0.0.255"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]}
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[1].endswith("iban [iban], SSN [national_id]") and masked[2] is None and masked[3] == ""


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[100:600] = vectors[0]  # one vector in many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    got = topk.best_matches(whole.where("vec_id % 20 = 0"), whole, 5).collect()
    exact = np.floor(64 * vectors).astype(int)
    scores = exact @ exact.T
    want = [(q, rank, i, -s) for q in range(0, 900, 20)
            for rank, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in range(900) if i != q)[:5], 1)]
    assert sorted(map(tuple, got)) == want


def test_url_verdicts_match_sql(spark, data_dir):
    for part in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_dir, part)
        got = urlrules.judged_pages(spark, folder).toPandas()
        assert not mismatches(got, duck(folder).execute(urlrules.JUDGED_PAGES_SQL).df())


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edits(spark):
    long = words(400, 6)
    rows = [(1, long), (2, long), (3, long[: len(long) * 2 // 3] + words(130, 7)), (4, words(400, 8)), (5, None), (6, ""), (7, "ab")]
    df = syncmers.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "print")
    prints = {r["doc_id"]: r["print"] for r in df.collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6] == "" and prints[7]
    pairs = spark.createDataFrame([(prints[1], prints[i]) for i in (2, 3, 4)], "a string, b string")
    same, edited, other = (r[0] for r in pairs.select(syncmers.likeness(pairs["a"], pairs["b"])).collect())
    assert same == 1 and 0.3 < edited < 0.8 and other < 0.1


def test_fingerprints_compare_texts_of_any_length(spark):
    text = words(75, 14)
    rows = [(text[:395], text[:405]), ("".join(map(chr, range(0x4E00, 0x4E64))), "".join(map(chr, range(0x4E00, 0x4E6E))))]
    df = spark.createDataFrame(rows, "a string, b string")
    df = syncmers.with_fingerprint(syncmers.with_fingerprint(df, "a", "one"), "b", "other")
    assert all(r[0] > 0.7 for r in df.select(syncmers.likeness(df["one"], df["other"])).collect())


def test_shared_passages_are_found_by_position(spark):
    passage = words(40, 15)
    rows = [(1, f"{words(3000, 16)} {passage} {words(50, 17)}", f"{words(20, 18)} {passage}"), (2, words(90, 19), words(90, 20)), (3, None, "")]
    (found,) = syncmers.shared_passages(spark.createDataFrame(rows, "pair long, a string, b string"), "a", "b").collect()
    assert (found["pair"], found["shift"]) == (1, 20 - 3000) and found["anchors"] > 5
    assert 3000 <= found["first"] < 3010 and 3025 < found["last"] <= 3035


def test_toxicity_is_learnt_for_held_out_texts(spark):
    rows = [(i, words(40, i + 100) + (" vilest" if i % 4 == 0 else "")) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(spark, docs, labels).collect()}
    assert got == {i: int(i < 600 and i % 4 == 0) for i in range(602)}
    nothing = toxicity.score_toxicity(spark, docs, labels.limit(0)).collect()
    assert len(nothing) == 602 and {r["score"] for r in nothing} == {0.0}


def test_toxicity_weighs_all_words_of_a_text(spark):
    def mixed(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(words(300, 12).split(), k=n))

    rows = [(i, mixed(60, i) + " vilest" * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, mixed(900, 400) + " vilest"), (401, mixed(60, 401))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(spark, docs, labels).where("doc_id >= 400").collect()}
    assert got[400]["evidence"][0]["cosine"] < 0.9 and got[401]["evidence"] and not got[401]["predicted"]


def test_best_segmentations_match_all_paths():
    from sentencepiece import SentencePieceProcessor

    coder = segmentation.Segmenter(segmentation.default_vocabulary(), 3)
    model = SentencePieceProcessor(model_file=segmentation.default_vocabulary())
    scores = {
        model.id_to_piece(i): (-np.log(2 - model.get_score(i)), np.array([i], "<u4").tobytes())
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    }

    def paths(text: str):
        if not text:
            yield 0.0, b""
        for end in range(1, len(text) + 1):
            if text[:end] in scores:
                score, code = scores[text[:end]]
                yield from ((score + s, code + c) for s, c in paths(text[end:]))

    for text in ("the thing", "a b, cat", "hello", "  a", "if a:    b", "a   "):
        best = coder.encode(text)
        want = sorted((s for s, _ in paths("▁" + re.sub(" ", "▁", text))), reverse=True)[:3]
        assert [s for s, _ in best] == pytest.approx(want) and len({ids for _, ids in best}) == len(best)
        assert {coder.decode(ids) for _, ids in best} == {text}
    assert coder.decode(coder.encode("x" + " " * 3001 + "y")[2][1]) == "x" + " " * 3001 + "y"
    assert coder.decode(coder.encode("x\n日本 😀")[0][1]) == "x\n日本 😀" and coder.encode("") == [(0.0, b"")]


def test_words_learnt_together_equal_words_learnt_alone():
    together, alone = (segmentation.Segmenter(segmentation.default_vocabulary(), 3) for _ in range(2))
    made_up = [*words(3000, 21).split(), *(f"{w}." for w in words(200, 22).split()), "日本" * 4, "a\nb", "x" * 40, ""]
    together._learn(set(made_up))
    for word in made_up:
        alone._learn_word(word)
        (score, ids, loss), (other, same, less) = together.known[word], alone.known[word]
        assert score == pytest.approx(other) and loss == pytest.approx(less)
        assert len(alone._choices(word)) == 1 or alone._choices(word)[1][0] == pytest.approx(score - loss)
        assert together.decode(ids) == alone.decode(same)


def test_segmentations_of_odd_documents(spark, documents, texts):
    rows = segmentation.segment_documents(documents, segmentation.default_vocabulary(), with_ids=True).collect()
    assert all(r["restored"] for r in rows)
    counts = Counter(r["doc_id"] for r in rows if r["rank"] == 1)
    assert counts == Counter(i for i, *_ in texts)
    for r in rows:
        assert len(r["ids"]) == 4 * r["n_pieces"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
    assert {(r["rank"], r["n_pieces"]) for r in rows if r["doc_id"] in (5, 6)} == {(1, 0)}
    assert not segmentation.segment_documents(documents.limit(0), segmentation.default_vocabulary()).collect()


def test_nearest_examples_equal_a_full_scan():
    draw = np.random.default_rng(11)
    held = [np.unique(draw.zipf(1.4, 60) % 500) for _ in range(1000)]
    weigh = lambda terms: (terms, (w := draw.random(len(terms)) + 0.1) / np.sqrt(w @ w))
    examples, toxic = [weigh(t) for t in held], draw.integers(0, 2, len(held))
    index = toxicity.ExampleIndex(list(range(1000)), toxic, np.ones(1000), examples, np.zeros(toxicity.TERMS))
    dense = np.zeros((1000, 500))
    for row, (terms, weights) in enumerate(examples):
        dense[row, terms] = weights
    for terms, weights in (weigh(np.unique(draw.zipf(1.4, n) % 500)) for n in (1, 5, 40, 200) for _ in range(20)):
        cosines = dense[:, terms] @ weights
        places, found = index.nearest(terms, weights, 15)
        best = np.sort(cosines[cosines > 0])[::-1][:15]
        assert found == pytest.approx(best, abs=1e-5)
        assert cosines[[index.ids[p] for p in places]] == pytest.approx(found, abs=1e-5)


def test_texts_without_words_get_the_toxic_share_of_such_examples(spark):
    rows = [(i, words(20, i) + " vilest" * (i % 2)) for i in range(40)]
    rows += [(i, ("", None, " ", "12 34")[i % 4]) for i in range(40, 140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i < 40 else int(i == 40)) for i in range(131)], "doc_id long, toxic int")
    bare = {r["score"] for r in toxicity.score_toxicity(spark, docs, labels).where("doc_id >= 40").collect()}
    assert len(bare) == 1 and bare.pop() < 0.05


@pytest.mark.parametrize("texts", [["two words"], ["", "one"], [], ["a b c d e f"]])
def test_tables_of_few_short_texts_pass_through(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(spark, docs, labels).count() == len(texts)
    assert neardup.near_duplicates(spark, docs).where("kept").count() == len(texts)


def test_very_long_urls_meet_only_rules_of_their_depth(spark):
    long = "http://" + "a." * 3000 + "b.com/x/y/" + "z/" * 20_000
    pages = spark.createDataFrame([(1, long), (2, "http://b.com/x/"), (3, None), (4, "http://com")], "page_id long, url string")
    rules = [("b.com", "/x/y/z/", "block"), ("com", "", "allow"), ("c.b.com", "/x/y/z/z/z", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    judged = {r["page_id"]: (r["rule"], r["verdict"]) for r in urlrules.judge_urls(pages, rules).collect()}
    assert judged == {1: ("b.com/x/y/z/", "block"), 2: ("com", "allow"), 3: (None, "allow"), 4: ("com", "allow")}
    assert {r["rule"] for r in urlrules.judge_urls(pages, rules.limit(0)).collect()} == {None}
