"""The document pipeline stage by stage on made-up rows."""

import corpus_pipeline
import pytest


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    words = lambda a, b: " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(a, b))
    rows = [(i, words(100 * i, 100 * i + 90), "en", f"s{i % 2}", 1) for i in range(40)]
    rows += [(100, words(0, 90), "en", "s0", 1), (101, words(0, 88), None, None, None), (102, "123", "en", "s0", 3), (103, None, "en", "s0", 3), (104, f"{words(9000, 9020)} {words(5000, 5030)}", "en", "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, words(5000, 5030))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        rows = docs.collect()
        assert {r.lang for r in rows} == {"en"}  # also where it was missing
        kept.append({r.doc_id for r in rows})
    clean = set(range(40))
    assert kept[0] == clean | {100, 101, 104} and kept[1] == kept[0] and kept[2] == clean | {104} and kept[3] == clean and kept[4] <= clean


def test_whole_run_with_odd_rows(spark, tmp_path):
    """Null and repeated ids, a repeated row and a table without benchmark items."""
    words = lambda a, b: " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(a, b))
    rows = [(None, words(0, 60), "en", "a", 1), (None, words(100, 160), None, None, None), (7, words(200, 260), "en", "a", 1)]
    rows += [(7, words(300, 360), "en", "a", 1), rows[2], (8, "", "en", "a", 0), (9, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns[:5] == docs.columns
    texts = [r.text for r in found.collect()]
    assert len(texts) == len(set(texts)) and set(texts) <= {r[1] for r in rows[:4]}


@pytest.mark.parametrize(("stage", "function"), [(corpus_pipeline.known_language, "judged("), (corpus_pipeline.unrepeated_lines, "_without(")])
def test_filters_do_not_run_python_on_a_text_twice(spark, tmp_path, stage, function):
    docs = spark.createDataFrame([(1, "one two", "en", "a", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    plan = stage(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"ArrowEvalPython [{function}") == 1
