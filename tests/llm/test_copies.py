"""Equal texts against grouping them in Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.llm.copies import drop_copies, find_copies

LONG = "Long text É " * 50_000
# Made-up documents with nulls, repeated ids and repeated rows.
ROWS = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, " "), (8, LONG), (10, LONG.upper()), (11, LONG.upper().replace("É", "é")), (None, "same text"), (None, "no id"), (12, "twice"), (12, "twice"), (12, "another")]
ROWS += [(100 + i, "Hot" if i % 2 else "hot") for i in range(3000)]


def normal(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normal(text)].append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(map(repr, ((i, best[normal(t)], len(groups[normal(t)]), i == best[normal(t)]) for i, t in ROWS)))


def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, digest string, salt int").repartition(7)


def test_equals_grouping_texts(spark):
    assert sorted(repr(tuple(r)[:4]) for r in find_copies(documents(spark)).collect()) == expected()


def test_different_texts_with_one_digest_stay_apart(spark):
    found = find_copies(documents(spark), digest=lambda text: F.length(text) % 3)
    assert sorted(repr(tuple(r)[:4]) for r in found.collect()) == expected()


def test_keeps_one_document_of_each_text(spark):
    docs = documents(spark)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t in ROWS})
    assert drop_copies(docs.limit(0)).count() == find_copies(docs.limit(0)).count() == 0
