"""The corpus pipeline: every stage works on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from roadsift.llm.common import read, saved


def test_stages_filter_cut_and_pack(spark, sf_mid):
    docs = read(spark, sf_mid, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf_mid), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and counts[-1] > 0.3 * counts[0]
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[1] < counts[0] and counts[3] < counts[2] and counts[4] == counts[3]
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(docs.columns)


def test_an_empty_table_passes_all_stages(spark, sf_mid):
    docs = read(spark, sf_mid, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_mid)
        assert docs.count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark, sf_mid):
    # Made-up texts; ids are null or shared.
    one, two, three = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    docs = spark.createDataFrame([(None, one), (7, two), (7, two), (None, two), (7, three)],
                                 "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf_mid).collect()
    assert sorted((r.text, r.doc_id) for r in found) == [(one, None), (two, 7), (three, 7)]
