"""The corpus pipeline: every stage acts on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_documents import ODD, prose

SCHEMA = "doc_id long, text string, lang string, length long"


def _stored(spark, folder, rows, labels) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_drop_mask_and_pack(spark, tmp_path):
    good = {n: prose(n, 80) for n in range(60)}
    bad = {n: prose(n, 80).replace(" ", "!! ") for n in range(100, 160)}  # shouting, which no rule looks for
    # The first two are made-up contact data in otherwise good text.
    more = {200: f"{prose(200, 80)} Write to jo.doe@mail.example.com today.", 201: f"{prose(201, 80)} Call +1 (474) 555-5602 today.",
            202: good[7], 203: f"{good[8]} Indeed.", 204: "Too short.", 205: "", 206: None}
    texts = good | bad | more
    folder = _stored(spark, tmp_path, [(n, text, "en", 1) for n, text in texts.items()],
                     [(n, int(n < 100), 0) for n in [*good, *bad]])
    docs, kept = corpus_pipeline.table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, folder), f"test-{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.schema == before.schema
        if name == "personal_data":
            masked = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality_rules"] == texts.keys() - {204, 205, 206}
    assert kept["quality_model"] == good.keys() | {200, 201, 202, 203}
    assert kept["near_copies"] == kept["personal_data"] == kept["packing"] == good.keys() | {200, 201}
    assert masked[200].endswith("Write to [EMAIL] today.") and masked[201].endswith("Call [PHONE] today.")
    assert all(masked[n] == text for n, text in good.items())


def test_run_on_odd_and_empty_tables(spark, tmp_path):
    rows = [(n, text, None, 1) for n, text in enumerate(ODD)]
    folder = _stored(spark, tmp_path / "odd", [*rows, rows[9], (None, prose(2), None, None)], [(9, 1, 0), (None, 1, None)])
    packed = corpus_pipeline.run(spark, folder).collect()
    # The last two documents are copies of the one before them.
    assert {9, None} <= {r.doc_id for r in packed} and not {0, 1, 2, 10, 11} & {r.doc_id for r in packed}
    assert corpus_pipeline.run(spark, _stored(spark, tmp_path / "empty", [], [])).count() == 0
