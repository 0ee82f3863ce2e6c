"""Contamination against looking up every window of every item."""

import random
import re

from tillroll.llm import contamination
from tillroll.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            width = min(13, len(item))
            windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if item else set()
            for i in range(len(doc) - width + 1):
                if tuple(doc[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    found.add(item_id)
        out.append((str(doc_id), len(doc), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out)


def test_equals_looking_up_every_window(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SEGMENT", 50)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "straße", "ünlü"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 12, 13, 14, 20, 20, 60, 130])] + [(50, None), (51, "-- !"), (None, text(15)), (3, text(18))]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "É é")]
    for i in range(60):
        parts = [text(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            item = words(rng.choice(items)[1])
            start = rng.randint(0, max(0, len(item) - 12))
            parts += [", ".join(item[start : start + rng.randint(10, 40)]).upper(), text(rng.randint(0, 30))]
        docs.append((10 + i, " ".join(parts)))
    docs += [docs[20], (docs[21][0], text(30)), (None, docs[22][1])]
    found = find_contamination(spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect()) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 0, [])]
    assert find_contamination(docs.limit(0), items).count() == 0
