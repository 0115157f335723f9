"""The cleaning pipeline on the smallest corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        docs = spark.createDataFrame(docs.toPandas(), docs.schema)
        assert 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert packed.select("doc_id").distinct().count() == left


def test_one_document_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(80)]
    texts = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words)), (3, " ".join([*words[:-1], "changed"])),
             (4, " ".join(reversed(words))), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]


def test_groups_of_copies_outlast_line_removal(spark):
    lines = [f"line {i} " + " ".join(f"word{i}x{j}" for j in range(30)) for i in range(4)]
    near = ["\n".join(line for j, line in enumerate(lines) if j != i) for i in range(4)]
    texts = ["one text\nin two lines"] * 5 + near
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_site_boilerplate(spark, docs, "")
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {i: (t, len(t)) for i, t in enumerate(texts)}
