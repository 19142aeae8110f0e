"""Text operators against brute force, on small made-up rows that include nulls, blanks, ties and repeats."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.llm import fingerprints, language, lines, mixing, near_duplicates, packing, quality, rules, transcripts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOX = "the quick brown fox jumps over the lazy dog while the small cat sleeps near the old red barn door today"

#: Made-up documents; ``n`` and ``word`` are extra columns with names that operators use themselves.
ROWS = [
    (1, FOX, "a"), (2, FOX, "a"), (3, FOX + " again", "b"), (3, FOX + " again", "b"), (4, None, None), (5, "", "a"), (6, " \t\n ", "b"),
    (7, "One\nshared line \nONE\n\nend", "c"), (8, "shared line\nother words here", "c"), (9, "Été \U0001f600 naïve", None),
    (10, "x", "a"), (11, "a b c d e f g h " * 40, "a"), (12, "word " * 5000, "b"), (None, FOX, "a"), (13, "SHARED LINE", "a"),
]
SCHEMA = "doc_id long, text string, source string, n long, word string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "w") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_best_fit_takes_the_tightest_open_sequence():
    where, offsets, used = packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert used == 2 and sorted(zip(where, offsets, strict=True)) == [(0, 0), (0, 6), (1, 0), (1, 5), (1, 8)]
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 65, 500).tolist()
    where, offsets, used = packing.best_fit_decreasing(lengths, 64)
    ends = Counter()
    for w, o, n in sorted(zip(where, offsets, lengths, strict=True)):
        assert ends[w] == o
        ends[w] += n
    assert max(ends.values()) <= 64 and used <= sum(lengths) / 64 * 1.1


def test_packing_round_trip(docs, nothing):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"] or 0, p["start"])):
        found.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    for doc_id, text, _ in ROWS:
        if doc_id != 3:  # twice in the rows
            assert found[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(nothing, path).count() == 0


def test_line_dedup_and_its_index(docs, nothing):
    rows = {r["doc_id"]: r for r in lines.drop_common_lines(docs, least=3).collect()}
    assert (rows[7]["text"], rows[7]["__n_lines"], rows[7]["__n_dropped"]) == ("One\nONE\n\nend", 5, 1)
    assert rows[8]["text"] == "other words here" and rows[13]["text"] == "" and rows[4]["text"] == ""
    assert rows[1]["text"] == "" and rows[9]["text"] == ROWS[9][1] and len(rows) == len({r[0] for r in ROWS})
    assert lines.drop_common_lines(nothing).count() == 0
    before = lines.count_lines(docs)
    more = docs.filter("doc_id in (7, 8)")
    after = lines.update_counts(before, more)
    key = lambda df: sorted((bytes(r["key"]), r["documents"]) for r in df.collect())
    assert key(lines.update_counts(after, more, deleted=True)) == key(before) != key(after)
    shards = lines.build_shards(before, 4, 2)
    held = lambda df: b"".join(sorted(bytes(r["keys"]) for r in df.collect()))
    grown = lines.update_shards(shards, before, after, 4, 2)
    assert held(lines.update_shards(grown, after, before, 4, 2)) == held(shards) != held(grown)


def test_cuckoo_filter_keeps_what_it_holds():
    values = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    held = lines.CuckooFilter.holding(values[:2000])
    assert held.contains(values[:2000]).all() and held.contains(values[2000:]).sum() <= 5
    for v in values[:1000]:
        held.delete(int(v))
    assert held.contains(values[1000:2000]).all() and held.contains(values[:1000]).sum() <= 10


def _sets(text):
    words = (text or "").encode().lower().split()
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(spark, nothing):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "one"]
    for _ in range(12):  # made-up groups of copies with a few changed words
        base = rng.choice(vocabulary, 80).tolist()
        for changes in range(8):
            copy = list(base)
            for at in rng.integers(0, 80, changes):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    sets = [_sets(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2, 80).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (label[i], len(sets[i])) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_parity_never_exceeds_the_difference():
    rng = np.random.default_rng(1)
    for size, edits in [(0, 0), (1, 1), (150, 0), (150, 40), (3000, 900)]:
        shingles = rng.integers(0, 1 << 63, size + edits, dtype=np.uint64)
        a, b = np.unique(shingles[:size]), np.unique(shingles[edits:])
        differ = int(np.bitwise_count(near_duplicates.parity(a) ^ near_duplicates.parity(b)).sum())
        assert differ <= len(np.setxor1d(a, b)) and (size != 150 or differ >= 1.5 * edits)


def test_pairs_at_the_threshold_share_a_band():
    rng = np.random.default_rng(5)
    for _ in range(10_000):  # 8 shingles in common of 10
        shingles = rng.integers(0, 1 << 63, 10, dtype=np.uint64)
        assert (near_duplicates.signature(shingles[:9]) == near_duplicates.signature(shingles[1:])).any()


def test_near_duplicates_of_odd_rows(docs):
    rows = near_duplicates.near_duplicates(docs, 2, 80).collect()
    assert len(rows) == len(ROWS)
    assert {r["doc_id"]: r["component_id"] for r in rows} == {r[0]: {2: 1, 3: 1}.get(r[0], r[0]) for r in ROWS}


def test_mix_meets_its_targets(docs, nothing):
    rows = mixing.mix_sources(docs, [3, 1, 2]).collect()
    size = lambda t: len(WORD.findall(t or ""))
    assert len(rows) == len(ROWS) and sum(r["size"] for r in rows) == sum(size(r[1]) for r in ROWS)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    assert all(r["taken"] == r["size"] * len(r["positions"]) <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"]) for r in rows)
    assert mixing.mix_sources(nothing, [3, 1, 2]).count() == 0


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    assert found["a"] == 20 and math.isclose(found["b"], 295 / 3) and math.isclose(found[None], 590 / 3)


def test_rule_statistics_equal_brute_force(docs, nothing):
    for r, (_, text, _) in zip(rules.apply_rules(docs).collect(), ROWS, strict=True):
        words, windows, covered = WORD.findall(text or ""), Counter(), set()
        windows.update(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if windows[tuple(words[i : i + 8])] > 1:
                covered.update(range(i, i + 8))
        told = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(covered), len(told) - len(set(told)))
        assert r["kept"] == (r["failed"] is None)
    assert rules.apply_rules(nothing).count() == 0


def test_stop_words_count_in_any_case_and_only_where_a_list_exists(spark):
    title = "The Keeper Of The Old Mill Went To Town With A Basket And Sold It For A Coin That Was On The Table"
    russian = "старый мельник пошёл утром в город с корзиной яблок и продал их на рынке за монету потом он вернулся домой к своей семье и лёг спать"
    names = " ".join(f"Item{i}" for i in range(30))
    rows = [(1, title, "en"), (2, russian, "ru"), (3, russian, None), (4, names, "en"), (5, names, None), (6, names, "pl")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    failed = {r["doc_id"]: r["failed"] for r in rules.apply_rules(texts).collect()}
    assert failed == {1: None, 2: None, 3: None, 4: "stop_words", 5: "stop_words", 6: None}
    assert rules.apply_rules(texts.drop("lang")).filter("kept").count() == 3


def test_fingerprints_add_up(spark):
    texts = spark.createDataFrame([("a", "one two\nthree"), ("b", "three\none two"), ("c", "one two"), ("d", "three"), ("e", None), ("f", "")], "id string, text string")
    found = {r["id"]: (r["exact"], r["pairs"], r["n_pairs"]) for r in fingerprints.fingerprints(texts, ["id"]).collect()}
    assert found["a"] == found["b"] and found["e"] == found["f"] != found["c"]
    made = fingerprints.fingerprints(texts, ["id"]).select("id", F.struct("exact", "pairs", "n_pairs").alias("f"))
    pair = made.filter("id = 'c'").select(F.col("f").alias("x")).join(made.filter("id = 'd'").select(F.col("f").alias("y")))
    total = pair.select(fingerprints.combined(F.col("x"), F.col("y")).alias("s"), "x", "y").select("s", "x", fingerprints.combined(F.col("s"), F.col("y"), -1).alias("back")).first()
    assert tuple(total["s"]) == found["a"] and total["back"] == total["x"]


def test_languages_of_held_out_texts(spark, nothing):
    words = {"en": "the and of house water with", "de": "der und von haus wasser mit"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[k].split(), 12)), k) for i in range(200) for k in [("en", "de")[i % 2]]]
    rows += [(900, None, "en"), (901, "123 ...", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled, F.col("doc_id") % 3 != 1)
    found = {r["doc_id"]: r for r in language.identify_languages(labelled, model).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows[:200]) and all(0 <= r["score"] <= 1 for r in found.values())
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert language.fit_language_model(nothing.withColumn("lang", F.col("word")), F.lit(True)).predict("text") == ("und", 0.0)


def test_boosted_trees_separate_and_flatten():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    trees = quality.fit_trees(x[:1500], y[:1500], trees=40)
    assert ((trees.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert np.allclose(quality.fit_trees(x[:0], y[:0]).score(x[:2]), 0.5)
    assert np.isfinite(quality.document_statistics(b"")).all()


def test_transcripts_find_unmarked_speakers(spark):
    chats = [(i, "User: hello there?\n\nfine thanks\nand you\nUser: good?\nBot: yes", ["user", "assistant", "+assistant", "user", "assistant"]) for i in range(30)]  # made-up chat turns
    labelled = spark.createDataFrame([*chats, (99, None, None)], "conv_id long, text string, states array<string>")
    found = transcripts.parse_transcripts(labelled, transcripts.fit_turn_model(labelled)).collect()
    assert [t["role"] for t in found[0]["turns"]] == ["user", "assistant", "user", "assistant"]
    assert found[0]["turns"][1]["text"] == "fine thanks\nand you" and found[-1]["turns"] == [] and found[-1]["rendered"] == ""


def test_transcripts_keep_text_that_looks_like_a_mark(spark):
    told = ["https://example.org/a", "Note: read this", "if x:", "else:", "  indented: line", "> quoted"]
    text = "User: see\n" + "\n".join(told) + "\nBot: https://example.org/b\nelse:\nUser: Note: thanks"  # made-up chat turns
    states = ["user", *["+user"] * len(told), "assistant", "+assistant", "user"]
    labelled = spark.createDataFrame([(i, text, states) for i in range(30)], "conv_id long, text string, states array<string>")
    model = transcripts.fit_turn_model(labelled)
    new = spark.createDataFrame([(1, text), (2, "https://example.org/c\nUser: hi"), (3, "Warning: hot\nBot: yes")], "conv_id long, text string")
    found = {r["conv_id"]: r for r in transcripts.parse_transcripts(new, model).collect()}
    assert [t["text"] for t in found[1]["turns"]] == ["\n".join(["see", *told]), "https://example.org/b\nelse:", "Note: thanks"]
    assert "https://example.org/c" in found[2]["rendered"] and "Warning: hot" in found[3]["rendered"]


def test_packed_ids_equal_the_tokenizer_also_for_special_tokens(spark):
    import os
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One <|endoftext|> two", "<|ENDOFTEXT|> A", "Ab<|endoftext|>Cd. x", "<|startoftext|>", "a <| b |>", "Été <|EndOfText|>!", FOX]
    rows = packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        ids = [*Tokenizer.from_file(path).encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
