"""The similarity join against a comparison of all pairs."""

import random

from tillroll.llm.jaccard_join import near_duplicates


def brute_force(rows):
    """Ids, set sizes and components by comparing every pair of documents."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(d), len(s), str(least.get(find(i)) if s else d)) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def invented():
    """Made-up texts: chains of edited copies, shared passages, short and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "  \n", "one", "ONE", "a b c d", "a b c d e", "a b c d e f", "x" * 50_000]
    for size in (8, 12, 25, 31, 32, 40, 41, 64, 79, 100, 400):
        base = rng.choices(words, k=size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            copy += rng.choices(words, k=rng.choice([0, 0, 1, size // 20, size // 8]))
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    texts += [" ".join(rng.choices(words, k=30) + passage) for _ in range(60)]
    texts += [" ".join(passage)] * 40
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return [*rows, rows[20], (rows[30][0], "a repeated id"), (None, rows[40][1]), (None, "alone without an id")]


def test_equals_comparing_all_pairs(spark):
    rows = invented()
    docs = spark.createDataFrame([(t, d, 0, "x") for d, t in rows], "text string, doc_id long, root int, signature string")
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates(docs.repartition(5)).collect())
    assert found == brute_force(rows)


def test_a_large_group_close_to_the_limit(spark):
    """Copies of one made-up text with so many edits each that most pairs are just
    below or above the limit."""
    rng = random.Random(9)
    base = rng.choices([f"w{i}" for i in range(5000)], k=700)
    texts = []
    for _ in range(250):
        copy = list(base)
        for at in rng.sample(range(700), rng.randint(5, 22)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
