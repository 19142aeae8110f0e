"""Phrase mining, subword encoding and fill-in-the-middle texts against plain versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from farpoint.llm.fill_middle import document_fill_middle, join_pieces, middle_pieces, place_pieces, restored_digests
from farpoint.llm.phrases import collocations, document_phrases
from farpoint.llm.subwords import decode_ids, document_subwords, encode_texts

SCHEMA = "doc_id long, text string, lang string, hash long, ids string, words int"


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, t, lang in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def best_phrases(rows, least, longest, top):
    """Counts every phrase and scores it at every cut."""
    counts, total = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in often.items():
            inside = any(100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items() if len(q) > len(p))
            if not inside:
                score, _, left, right = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,longest,one_in", [(3, 3, 4), (2, 4, 1), (5, 2, 50)])
def test_phrases_equal_plain_counts_however_small_the_sample(spark, least, longest, one_in):
    draw = random.Random(least)
    words = ["the", "The", "of", "new", "york", "cité", "a-b", "x"]
    rows = [(i % 50, "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randint(0, 30))), draw.choice(["en", "fr", None])) for i in range(150)]
    rows += [(None, None, "en"), (7, "", None), (8, " \n ", "en"), rows[3], rows[3]]
    got = sorted(tuple(r) for r in collocations(frame(spark, rows), least, longest, 20, one_in=one_in).collect())
    assert got == best_phrases(rows, least, longest, 20)


def test_phrases_of_all_documents(spark, sf0001):
    rows = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_phrases(spark, sf0001).collect()) == best_phrases(rows, 10, 3, 2000)


def odd_texts():
    """Texts made up of white space, marks and letters that tokenizers treat in their own ways."""
    draw = random.Random(5)
    parts = ["\t", "\n", "\r", " ", " ", chr(0x85), chr(0xA0), chr(0x2003), chr(0x3000), chr(0x1C), "a", "é", "1", "'s", "<|endoftext|>", "<|", chr(0x301), "中", "😀", "."]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(400)] + ["", None, "x" * 50000, "ab " * 300000]


@pytest.mark.parametrize("table_words", [0, 40, 1 << 19])
def test_subwords_equal_the_tokenizer(spark, table_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), odd_texts()
    encoded = encode_texts(frame(spark, [(i, t, "en") for i, t in enumerate(texts)]), path, table_words)
    for row in decode_ids(encoded, path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_that_cut_a_character_decode_like_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(2)
    ids = [[draw.randrange(50257) for _ in range(draw.randint(0, 9))] for _ in range(300)] + [None]
    rows = decode_ids(spark.createDataFrame(list(enumerate(ids)), "n int, ids array<int>"), path).collect()
    assert all(r.text == tokenizer.decode(ids[r.n] or [], skip_special_tokens=False) for r in rows)


def test_subwords_of_all_documents(spark, sf0001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_subwords(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id]))


def rearranged(doc_id, text):
    """The output text, all at once."""
    h = [int(sha(f"1:{doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return ("spm", a, b - a, suffix + prefix + middle) if h[3] % 100 < 20 else ("psm", a, b - a, prefix + suffix + middle)


def test_fill_in_the_middle_of_odd_texts(spark):
    texts = [t or "" for t in odd_texts()] + ["a<P>b", "<S", "<", "M>"] * 5
    docs = frame(spark, [(i, t or None, "en") for i, t in enumerate(texts)] + [(3, texts[3] or None, "en")] * 2)
    rows = restored_digests(place_pieces(middle_pieces(docs))).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), 3, 3])
    whole = {r.doc_id: r.output for r in join_pieces(middle_pieces(docs)).collect()}
    for r in rows:
        form, prefix, middle, output = rearranged(r.doc_id, texts[r.doc_id])
        assert (r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (form, prefix, middle, sha(output))
        assert r.restored_sha256 == sha(texts[r.doc_id]) and r.n == len(texts[r.doc_id]) and whole[r.doc_id] == output


def test_fill_in_the_middle_of_all_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_fill_middle(spark, sf0001).collect()
    assert len(rows) == len(texts) and all(r.restored_sha256 == sha(texts[r.doc_id]) and r.output_sha256 == sha(rearranged(r.doc_id, texts[r.doc_id])[3]) for r in rows)


def test_empty_tables(spark):
    path, docs = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), frame(spark, [])
    assert collocations(docs).collect() == []
    assert decode_ids(encode_texts(docs, path), path).collect() == []
    assert restored_digests(place_pieces(middle_pieces(docs))).collect() == []
