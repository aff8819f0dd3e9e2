"""Host reputations, archives, source mixes, shards and classifiers on small made-up rows, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pkgfleet.llm.cotraining import co_train
from pkgfleet.llm.hilbert import hilbert_index, hilbert_shards
from pkgfleet.llm.hosts import judge_urls
from pkgfleet.llm.mixing import plan_mix
from pkgfleet.llm.quality import judge_quality
from pkgfleet.llm.warc import read_pages, write_archive

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_come_before_reputation(spark):
    want = {
        "https://WWW.Example.com/en/x?q=1": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://shop.net/es/a": ("shop.net", "/es/a", "net/es/", "block"),
        "http://spam.org/a": ("spam.org", "/a", None, "block"),
        "http://fine.org/b#c": ("fine.org", "/b", None, "allow"),
        "http://unseen.org": ("unseen.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # ``verdict`` clashes with an added column.
    pages = spark.createDataFrame([(url, 1) for url in [*want, None]], "url string, verdict int")
    outcomes = spark.createDataFrame(
        [("http://spam.org/", 0), ("http://fine.org/", 1)] * 40 + [(None, 1), ("http://spam.org/", None)], "url string, good int"
    )
    rows = judge_urls(pages, outcomes, RULES).collect()
    assert len(rows) == len(want) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == want
    # Without outcomes only rules block.
    rows = judge_urls(pages, outcomes.limit(0), RULES).collect()
    assert {r["url"] for r in rows if r["verdict"] == "block"} == {"http://example.com/en/", "http://shop.net/es/a"}


def test_archived_pages_come_back(spark):
    rows = [
        (5, "http://a.org/x", "<p>é</p>"),
        (3, "http://b.org/", "<p>é</p>"),
        (3, "http://b.org/", "<p>é</p>"),
        (7, None, None),
        (8, "http://a.org/x", ""),
        (9, "http://c.org/long", "long " * 50_000),
        (None, "no url", "only"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_pages(write_archive(pages), pages).collect()
    seen = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found]
    want = [(3, 9, "response", None), (3, 9, "revisit", 3), (5, 9, "revisit", 3), (7, 0, "response", None), (8, 0, "revisit", 7)]
    want += [(9, 250_000, "response", None), (None, 4, "response", None)]
    assert sorted(seen, key=str) == sorted(want, key=str)
    texts = {(h or "").encode() for _, _, h in rows}
    assert {bytes(r["payload"]) for r in found if r["record_type"] == "response"} == texts
    assert read_pages(write_archive(pages.limit(0)), pages.limit(0)).count() == 0


def _targets(sizes: dict, weights: dict) -> dict:
    """Shares by weight, the excess of full sources dealt out again until none is above twice its size."""
    full: dict = {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(full.values())
        open_weight = sum(w for s, w in weights.items() if s not in full)
        shares = {s: rest * w / open_weight for s, w in weights.items() if s not in full}
        over = {s: 2.0 * sizes[s] for s, x in shares.items() if x > 2 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0}
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choices([*weights], [70, 20, 5, 5])[0], 0) for i in range(1500)]
    rows += [(2000, None, "a", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    given = spark.createDataFrame([*weights.items()], "source string, weight double")
    plan = plan_mix(docs, given).collect()
    assert len(plan) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in plan:
        assert r["size"] == len((r["text"] or "").split()) and len(r["shards"]) <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["shards"])
    want = _targets(sizes, weights)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - want[s]) < 100 for s in weights)
    again = plan_mix(docs.repartition(5), given).collect()
    assert sorted((r["doc_id"], r["shards"]) for r in again) == sorted((r["doc_id"], r["shards"]) for r in plan)
    assert plan_mix(docs.limit(0), given).count() == 0


def test_curve_visits_every_cell_in_single_steps():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i, "en" if i % 3 else None, "hot" if i % 5 else f"s{i}", i % 17, "x") for i in range(500)] + [(1, "en", "hot", None, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars int, shard string")
    slots = defaultdict(list)
    for r in hilbert_shards(docs, 7).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {71, 72}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(docs.limit(0), 7).count() == 0


def test_strings_with_a_common_beginning_are_kept_apart(spark):
    rows = [(i, f"common_crawl_{2017 + i * 7 % 8}" if i % 9 else None, 5) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars int")
    for columns in (["source", "n_chars"], ["source"]):
        sources = defaultdict(set)
        for r in hilbert_shards(docs, 9, columns).collect():
            sources[r["shard"]].add(r["source"])
        assert len(sources) == 9 and max(map(len, sources.values())) <= 2


def _labelled(n: int) -> list[tuple]:
    """Made-up texts: even ids are plain sentences, odd ones shop slogans."""
    rng = random.Random(9)
    plain = "the river runs past old houses where people meet and talk about weather work and children".split()
    shop = "BUY now CHEAP pills click HERE best offer $$$ free WIN casino bonus deal order TODAY limited".split()
    return [(i, " ".join(rng.choices(shop if i % 2 else plain, k=60)), "en", "web", 300) for i in range(n)]


def test_quality_counts_and_held_out_verdicts(spark):
    five = "one two three four five"
    odd = [None, "", " \n\t", "é* & <b>\n\nx y\nx y\n x y\n", f"{five} six {five}\n" + "z " * 30, "w" * 100_000]
    rows = [(i, t, 1) for i, t, *_ in _labelled(300)] + [(1000 + i, t, 1) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(0, None), (None, 1)], "doc_id long, quality int")
    judged = judge_quality(docs, labels).collect()
    assert len(judged) == len(rows)
    for r in judged:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 5)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
    held_out = [r for r in judged if 200 <= r["doc_id"] < 300 and not r["base_failed"]]
    assert len(held_out) > 50 and all(r["kept"] == (r["doc_id"] % 2 == 0) for r in held_out)


def test_co_training_judges_documents_it_has_no_label_for(spark):
    rows = [*_labelled(300), (None, None, None, None, None), (500, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(100)] + [(0, None)], "doc_id long, good boolean")
    scored = co_train(docs, labels).collect()
    assert len(scored) == len(rows)
    held_out = [r for r in scored if r["doc_id"] is not None and 100 <= r["doc_id"] < 300]
    assert np.mean([r["kept"] == (r["doc_id"] % 2 == 0) for r in held_out]) > 0.95
    assert {r["score"] for r in co_train(docs, labels.limit(0)).collect()} == {0.5}


def test_a_few_telling_words_in_a_long_text_count(spark):
    """Made-up texts: every fourth one holds three rude words among 200."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(300)]
    rude = "zkwub gfyxx qqpod vjhmm".split()
    rows = []
    for i in range(1000):
        words = rng.choices(plain, k=200)
        for at in rng.sample(range(200), 0 if i % 4 else 3):
            words[at] = rng.choice(rude)
        rows.append((i, " ".join(words), "en", "web", 1200))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, i % 4 > 0) for i in range(700)], "doc_id long, good boolean")
    kept = {r["doc_id"]: r["kept"] for r in co_train(docs, labels).collect()}
    assert np.mean([kept[i] for i in range(700, 1000) if i % 4 == 0]) < 0.1
    assert np.mean([kept[i] for i in range(700, 1000) if i % 4]) > 0.95
