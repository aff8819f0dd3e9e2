"""Corpus operators against plain Python on small rows, odd ones included."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from pkgfleet.llm.bpe import Merges, Tokenizer, Transducer
from pkgfleet.llm.jaccard import ngram_jaccard_join
from pkgfleet.llm.radix import exact_duplicates
from pkgfleet.llm.substrings import drop_repeated_passages


def _texts() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, and rows without text, words or id."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base, passage = rng.choices(words, k=120), rng.choices(words, k=60)
    rows = [(i, " ".join(rng.choices(words, k=80))) for i in range(4)]
    rows += [(10, " ".join(base)), (11, " ".join(base).upper()), (12, " ".join([*base[:-1], "other"])), (13, " ".join(base[:60]))]
    rows += [(20 + i, " ".join([*rng.choices(words, k=30), *passage, *rng.choices(words, k=30)])) for i in range(3)]
    return [*rows, (30, None), (31, ""), (32, " \n\t"), (33, "Two words"), (34, "two  WORDS"), (None, "no id"), (11, rows[5][1])]


@pytest.fixture(scope="module")
def docs(spark):
    # ``n`` and ``kept`` clash with names that operators use or add.
    rows = [(i, t, 1, "x") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, kept string").coalesce(1)


def _words(text):
    return (text or "").lower().encode().split()


def test_exact_duplicates_keep_the_largest_id(docs):
    groups = defaultdict(list)
    for i, text in _texts():
        groups[(text or "").lower()].append(i)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(_texts()) and sum(r["kept"] for r in rows) == len(groups)
    for r in rows:
        group = groups[(r["text"] or "").lower()]
        assert r["group_size"] == len(group) and r["keep_id"] == (max(group) if None not in group else None)


def test_near_duplicates_form_the_components_of_all_links(docs):
    sets = []
    for i, text in _texts():
        w = _words(text)
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    name = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y) > 0:
                    name[a] = name[b] = min(name[a], name[b])
    least = {c: min((sets[k][0] for k in range(len(sets)) if name[k] == c and sets[k][0] is not None), default=None) for c in name}
    want = sorted(((i, len(s), least[name[k]]) for k, (i, s) in enumerate(sets)), key=str)
    assert sorted(map(tuple, ngram_jaccard_join(docs).members.collect()), key=str) == want


def test_repeated_passages_go_from_later_documents(docs):
    first = {}
    for i, text in _texts():
        w = (text or "").split()
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, text in _texts():
        w = (text or "").split()
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        want.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    rows = drop_repeated_passages(docs).select("doc_id", "kept_text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Library.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = Tokenizer(file.read())
    odd = ["", " ", "a" * 3000, "ab" * 2000, "ΑΣ Straße ﬁ é", "it's 1234 <|endoftext|>x", "!" * 500, "日本語 текст 🙂\r\n"]
    for text in [*odd, *(t or "" for _, t in _texts())]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, dtype="<u4").tolist() == ids
        assert "".join(own.decode(packed)) == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = Tokenizer(file.read())
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a".join(points[at : at + 64]) for at in range(0, len(points), 64)]
    for text, found in zip(texts, Library.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == found.ids, hex(ord(text[0]))


def test_long_runs_are_encoded_but_not_remembered():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = Tokenizer(file.read())
    text = " ".join(["x1-" * 40, "short", "y" * 500, "short"])
    assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == Library.from_file(path).encode(text, add_special_tokens=False).ids
    known = own.short_ids.cache_info().currsize
    own.encode("z" * 100_000)
    assert own.short_ids.cache_info().currsize == known


def test_the_end_of_a_word_may_come_in_one_go():
    merges = Merges({t: i for i, t in enumerate(["a", "b", "ab", "b</w>", "ab</w>", "abab</w>"])}, [("a", "b</w>"), ("a", "b"), ("ab", "ab</w>")], "</w>")
    for word, tokens in {"ab": ["ab</w>"], "abab": ["abab</w>"], "aabab": ["a", "abab</w>"], "bab": ["b", "ab</w>"]}.items():
        for cut in range(len(word)):
            reader = Transducer(merges)
            assert [*reader.feed(word[:cut]), *reader.finish(word[cut:])] == tokens
