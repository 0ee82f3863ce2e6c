"""Repeated lines and chunks against plain Python over all documents."""

import itertools
import random
import re

from tillroll.llm import queries
from tillroll.llm.repeats import drop_repeated_chunks, drop_repeated_lines

PASSAGE = " ".join(f"word{i}" for i in range(30))
# Made-up documents, with nulls, repeated rows and repeated ids.
ROWS = [
    (3, f"first line\n{PASSAGE}\nlast line"), (1, f"alone\n{PASSAGE.upper()}  \nmore"), (2, f"{PASSAGE}\n{PASSAGE}"), (2, f"{PASSAGE}\n{PASSAGE}"),
    (5, None), (6, ""), (7, "\n\n"), (None, f"no id\n{PASSAGE}"), (8, "a\nb\nc\nd\ne\nf\ng"), (9, "new\na\nb\nc\nd\ne\nf\ng"), (9, "z\na\nb\nc\nd\ne\nf\ng\n"), (10, "a\nb\nc\nd\ne\nf\ng"),
]


def line_spans(text):
    return [(x.start(), x.end(), x.group()) for x in re.finditer(r".*\S.*", text or "")]


def expected(rows, alike, enough):
    """The lines of each row in a run of lines that stands earlier: every run
    that is long enough is looked up among all before it."""
    found, before = {}, set()
    for row in sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is not None, r[0] or 0)):
        spans, again, own = line_spans(row[1]), set(), []
        same = [alike(x[2]) for x in spans]
        for i in range(len(spans)):
            before |= {run for run, end in own if end <= i}
            runs = [(tuple(same[i:j]), j) for j in range(i + 1, len(spans) + 1) if enough(same[i:j])]
            again |= {spans[at][:2] for run, j in runs if run in before for at in range(i, j)}
            own += runs
        before |= {run for run, _ in own}
        found[row] = sorted(again)
    return [found.get(r, []) for r in rows]


def check(spark, operator, alike, enough, rows=ROWS):
    docs = spark.createDataFrame([(d, t, "x", i) for i, (d, t) in enumerate(rows)], "doc_id long, text string, key string, spans int").repartition(3)
    found = sorted(operator(docs).collect(), key=lambda r: r.spans)
    assert found[0].asDict().keys() == {"doc_id", "text", "key", "spans", "removed"}
    assert all(a.end <= b.start for r in found for a, b in itertools.pairwise(r.removed))
    lines = [[(a, b) for a, b, _ in line_spans(t) if any(x.start <= a and b <= x.end for x in r.removed)] for (_, t), r in zip(rows, found, strict=True)]
    assert lines == expected(rows, alike, enough)
    assert [len(line_spans(t)) - len(x) for (_, t), x in zip(rows, lines, strict=True)] == [len(line_spans(r.text)) for r in found]
    assert operator(docs.limit(0)).count() == 0
    return {(r.doc_id, r.text) for r in found}


def enough_words(run):
    return sum(map(len, run)) >= 25


def test_lines(spark):
    texts = check(spark, drop_repeated_lines, lambda line: tuple(line.lower().split()), enough_words)
    assert {(None, f"no id\n{PASSAGE}"), (1, "alone\nmore"), (2, ""), (3, "first line\nlast line"), (5, None), (7, "\n\n")} <= texts


def test_short_lines_that_repeat_together(spark):
    rng = random.Random(2)
    wrapped = [" ".join(f"w{i}x{j}" for j in range(11)) for i in range(6)]
    rows = [(1, "\n".join(["one", *wrapped, "end"])), (2, "\n".join(["two", *wrapped[:5], " ", wrapped[5].upper(), "stop"])), (3, "\n".join(["three", *wrapped[2:4], "a b"])), (4, "\n".join(wrapped[::-1]))]
    common = [" ".join(f"c{i}" for _ in range(n)) for i, n in enumerate((1, 3, 8, 12, 24, 25, 40))]
    rows += [(10 + i, "\n".join(rng.choices(common, k=rng.randint(1, 12)))) for i in range(150)]
    texts = dict(check(spark, drop_repeated_lines, lambda line: tuple(line.lower().split()), enough_words, rows))
    assert texts[2] == "two\nstop" and texts[3] == rows[2][1] and texts[4] == rows[3][1]


def test_passages_within_lines(spark, tmp_path):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [some(51 + i) for i in range(60)]
    rows = [(i, " ".join([*some(i), *p, *some(9)]) + "\nend") for i, p in enumerate(passages)]
    rows += [(100 + i, "\n".join([" ".join(["own", *p[:20]]), " ".join(p[20:]).upper() + " rest", "last"])) for i, p in enumerate(passages)]
    rows += [(200 + i, " ".join([*some(30), *p[:33], *some(30)])) for i, p in enumerate(passages)]
    spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert all(found[i].text == t and found[i].n_removed == 0 for i, t in rows if not 100 <= i < 200)
    for i, p in enumerate(passages):
        left = found[100 + i].text.lower().split()
        assert left[0] == "own" and left[-2:] == ["rest", "last"] and len(left) - 3 <= 32 < len(p)
        assert found[100 + i].n_removed >= len(rows[60 + i][1]) - len(found[100 + i].text) - 1 > 0


def drop_any_chunks(docs):
    return drop_repeated_chunks(docs, min_words=2)


def test_chunks(spark):
    texts = check(spark, drop_any_chunks, str, lambda run: len(run) >= 2)
    assert {(8, "a\nb\nc\nd\ne\nf\ng"), (9, "new"), (9, "z"), (10, "")} <= texts


def test_chunks_between_foreign_lines(spark):
    rng = random.Random(1)
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 4)] for p in range(40)]
    rows = [(p, "\n".join([f"before {p}", *lines, f"after {p}"])) for p, lines in enumerate(passages)]
    rows += [(100 + p, "\n".join([f"other {rng.random()}", *lines, "", f"more {rng.random()}"])) for p, lines in enumerate(passages)]
    rows += [(200, "x\nx\nx\nx\nx"), (201, "x\nx\nx"), (202, "u\n\nv\nw"), (203, "u\nv"), (204, "v\nu")]
    texts = dict(check(spark, drop_any_chunks, str, lambda run: len(run) >= 2, rows))
    assert all("passage" in texts[p] and "passage" not in texts[100 + p] for p in range(40))
    assert texts[200] == "x\nx" and texts[203] == "" and texts[204] == "v\nu"


def test_chunks_need_enough_words(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = [[line(60 // n + 1) for _ in range(n)] for n in (2, 3, 5, 10, 20) for _ in range(60)]
    short = ["}", "return", line(9)]
    rows = [(i, "\n".join([line(5), *p, line(5), *short])) for i, p in enumerate(passages)]
    rows += [(1000 + i, "\n".join([line(5), *short, line(5), *p, line(5)])) for i, p in enumerate(passages)]
    rows += [(5000, line(300_000)), (5001, "\n".join(["x"] * 100_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed) for r in drop_repeated_chunks(docs).collect()}
    assert all(found[i][0] == t for i, t in rows if i < 1000 or i == 5000)
    left = sum("\n".join(p[k : k + 2]) in found[1000 + i][0] for i, p in enumerate(passages) for k in range(len(p) - 1))
    assert left <= 3  # of 2100 pairs of lines in repeated passages
    assert all("\n".join(short) in found[1000 + i][0] for i in range(len(passages)))


def test_character_counts_follow_the_text(spark, tmp_path):
    rows = [(i, t, len(t or "")) for i, t in ROWS if i is not None]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.documents_without_repeated_lines, queries.documents_without_repeated_chunks):
        assert all(r.n_chars == len(r.text or "") for r in query(spark, str(tmp_path)).collect())
