"""Ranked search, fill-in-the-middle examples and MinHash near duplicates against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pkgfleet.llm.infill import MultibyteIndex, fill_in_middle, original_text
from pkgfleet.llm.lexical import ranked_search
from pkgfleet.llm.minhash import CHUNK, CHUNKS, _listed_here, chunk_keys, minhash_near_duplicates
from pkgfleet.llm.words import BLOCK_BYTES

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _made_up_texts() -> list[tuple]:
    """Invented texts: copies, near copies, wide characters, marks, and rows without text, terms or id."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "É", "Ünd", "KelvinK", "新") for b in range(60)]
    base = rng.choices(words, k=90)
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(3, 90)))) for i in range(60)]
    for i in range(60, 90):
        copy = list(base)
        for at in rng.sample(range(90), k=i % 9):
            copy[at] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "One"), (104, "oNE"), (105, "a <S> b"), (106, "--- ..."), (107, "x😀y" * 40)]
    return [*rows, (None, " ".join(base)), (7, rows[7][1]), (61, "another text under a known id")]


@pytest.fixture(scope="module")
def docs(spark):
    # ``form``, ``n`` and ``score`` clash with names that operators use or add.
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in _made_up_texts()], "doc_id long, text string, n int, form string, score int").repartition(3)


def _example(i, text, letters=r"[A-Za-z]+|[^A-Za-z]"):
    text = text or ""
    tokens = re.findall(letters, text, re.S)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, letters", [("token", r"[A-Za-z]+|[^A-Za-z]"), ("character", r".")])
def test_examples_equal_slices_of_decoded_text(docs, unit, letters):
    made = fill_in_middle(docs, unit=unit).withColumn("original", original_text(F.col("example"), F.col("form"))).collect()
    want = Counter((i, t, *_example(i, t, letters), t or "") for i, t in _made_up_texts())
    names = ("doc_id", "text", "n_tokens", "form", "prefix_chars", "middle_chars", "example", "original")
    assert Counter(tuple(r[x] for x in names) for r in made) == want
    assert {r["form"] for r in made} == {"plain", "psm", "spm"} and made[0]["n"] == 1


def test_a_long_text_is_cut_like_a_short_one(spark):
    text = ("wörd 新字 plain " * (BLOCK_BYTES // 10)) + "e" * BLOCK_BYTES
    row = fill_in_middle(spark.createDataFrame([(5, text)], "doc_id long, text string"), percent=100).first()
    n, *_ = _example(5, text)
    assert row["n_tokens"] == n and row["form"] != "plain"
    assert sorted(row["example"].replace("<P>", "").replace("<S>", "").replace("<M>", "")) == sorted(text)


def test_positions_convert_both_ways():
    text = "aé新😀b" * 5
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert index.chars(places).tolist() == list(range(len(text) + 1)) and index.bytes(np.arange(len(text) + 1)).tolist() == places.tolist()


def _best(rows, query, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in rows]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    found = []
    for i, c in held:
        length = 10 + 90 * sum(c.values()) * n_docs // n_terms
        score = 0
        for t in set(term.findall((query or "").translate(LOWER))) & set(c):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, d in held if t in d) + 1)))
            score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
        if score > 0:
            found.append((-score, math.inf if i is None else i))
    return [(rank + 1, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(found)[:k])]


def test_search_equals_scoring_every_document(spark, docs):
    rows = _made_up_texts()
    asked = [(1, rows[70][1]), (2, rows[3][1]), (3, None), (4, "..."), (5, "unknownterm"), (6, "KA1 lo2 ka1"), (6, "one")]
    queries = spark.createDataFrame([(i, t, 0) for i, t in asked], "item_id long, text string, rank int")
    found = defaultdict(list)
    for r in ranked_search(docs, queries, k=4).collect():
        found[r["item_id"], r["text"]].append((r["rank"], r["doc_id"], r["score"]))
    want = {(i, t): _best(rows, t, 4) for i, t in asked}
    assert {q: sorted(x) for q, x in found.items()} == {q: x for q, x in want.items() if x}


def _sets(rows, size):
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        yield i, {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_form_the_components_of_all_links(docs):
    sets = list(_sets(_made_up_texts(), 2))
    name = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if name[a] != name[b] and 100 * len(x & y) >= 80 * len(x | y) > 0:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    groups = defaultdict(list)
    for at, (i, _) in enumerate(sets):
        groups[name[at]].append(math.inf if i is None else i)
    want = Counter((i, len(s), min(groups[name[at]])) for at, (i, s) in enumerate(sets))
    assert len(groups) < len(sets) - 10
    assert Counter((r["id"], r["n_shingles"], r["component"]) for r in minhash_near_duplicates(docs).collect()) == want


def test_signatures_that_differ_in_few_positions_share_a_key():
    rng = np.random.default_rng(2)
    signed = rng.integers(0, 256, (1, CHUNKS * CHUNK + 1), dtype=np.uint8).repeat(200, axis=0)
    for row in signed[1:]:
        row[rng.choice(CHUNKS * CHUNK, 2 * CHUNKS - 1, replace=False)] += 1
    keys = np.column_stack(list(chunk_keys(signed)))
    assert (keys == keys[0]).any(axis=1).all() and len(np.unique(keys[0])) == CHUNKS * CHUNK


def test_a_pair_is_listed_once_for_each_chunk_it_agrees_in(spark):
    rng = np.random.default_rng(4)
    one, other = rng.integers(0, 256, (2, CHUNKS * CHUNK + 1), dtype=np.uint8)
    other[: 3 * CHUNK] = one[: 3 * CHUNK]  # three chunks agree,
    other[CHUNK + 2] += 1  # the second but for one position
    keys = [(int(a), one.view(np.int64).tolist(), other.view(np.int64).tolist()) for a, b in (k for k in chunk_keys(np.stack([one, other]))) if a == b]
    listed = spark.createDataFrame(keys, "key long, a array<long>, b array<long>").where(_listed_here(F.col("key"), F.col("a"), F.col("b")))
    assert len(keys) == 2 * CHUNK + 1 and sorted(r["key"] >> 48 for r in listed.collect()) == [0, CHUNK + 2, 2 * CHUNK]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(none).isEmpty() and minhash_near_duplicates(none).isEmpty()
    assert ranked_search(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert ranked_search(none, spark.createDataFrame([(1, "one")], "item_id long, text string")).isEmpty()
