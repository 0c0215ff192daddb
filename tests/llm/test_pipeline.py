from collections import Counter

import corpus_pipeline
from regionlens.llm import mixing, substrings
from tests.llm.rows import SCHEMA, documents, words


def test_stages_fit_together(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < before
    assert corpus_pipeline.run(spark, sf0001).where("restored").count() == docs.count()


def test_cut_texts_stay_readable(spark):
    shared = "é" * 150
    rows = [(1, f"aé{shared}b", "en", "a", 3, "", ""), (2, f"xy{shared}c", "en", "a", 3, "", ""), (3, None, "en", "a", 3, "", "")]
    found = {r.doc_id: (r.text, r.n_chars) for r in substrings.cut_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ("ab", 2), 2: ("xyc", 3), 3: ("", 0)}


def test_mixed_rows_are_whole_and_as_many_as_planned(spark):
    rows = documents()
    rows.append(rows[-1])  # equal in every column
    rows += [(500 + i, "  " + "\n ".join(words(i, 30)) + " ", "en", "b", 1, "", "") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned, partly = Counter(), 0
    for r in mixing.plan_mix(docs).collect():
        whole, rest = divmod(r.taken, r["size"]) if r["size"] else (0, 0)
        planned[r.doc_id] += whole + (2 * rest >= r["size"] > 0)
        partly += rest > 0
    mixed = mixing.mix(docs).collect()
    assert partly and all(tuple(r) in rows for r in mixed)
    assert +planned == Counter(r.doc_id for r in mixed) and len(mixed) > len(+planned)


def test_a_long_document_at_the_cut_keeps_its_end(spark):
    # Targets of 45 and 9 words: the first is nearer to all of its document, the second to none.
    docs = spark.createDataFrame([(1, " ".join(words(1, 60)), "a"), (2, " ".join(words(2, 48)), "b")], "doc_id int, text string, source string")
    found = mixing.mix(docs, weights=(5, 1), share=0.5).collect()
    assert [(r.doc_id, r.text) for r in found] == [(1, " ".join(words(1, 60)))]


def test_cuts_keep_characters_that_do_not_repeat(spark):
    # Made-up texts: the passage ends within a character, and one text holds replacement characters of its own.
    shared = "".join(words(3, 80))
    rows = [(1, f"\ufffda中{shared}é\ufffd"), (2, f"b丮{shared}è")]
    found = substrings.cut_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "\ufffda中é\ufffd", 2: "b丮è"}
