import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from lakestar.sources.scratch import materialize
from tests.llm.samples import make_documents_df, collect_by_id


def make_text(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_each_stage_processes_previous_stage_output(spark, city, tokenizer):
    texts = {
        1: f"{make_text('a', 100)}\nSubscribe to our newsletter",
        # Synthetic toxic example built from insults in the labelled documents.
        2: f"stupid worthless idiot, pathetic loser\n{make_text('b', 20)}",
        3: f"Subscribe to our newsletter!\n{make_text('b', 20)}",
        4: f"{make_text('a', 100)} and more",
        5: f"{make_text('c', 80)} {make_text('a', 20)} {make_text('d', 80)}",
        6: make_text("b", 20),
        7: None,
        8: "",
    }
    docs_df = make_documents_df(spark, texts).select(
        "*", lit("en").alias("score"), expr("bigint(length(text)) AS n_chars")
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, docs_df, city))
        assert cleaned_df.dtypes == docs_df.dtypes
        docs_df = cleaned_df
        doc_ids_by_stage.append(sorted(collect_by_id(docs_df)))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 4, 5, 7, 8],
        [1, 3, 5, 7, 8],
        [1, 3, 5, 7, 8],
    ]

    expected = {
        1: texts[1],
        3: make_text("b", 20),
        5: f"{make_text('c', 80)} {make_text('d', 80)}",
        7: None,
        8: "",
    }
    assert collect_by_id(docs_df) == {
        i: (i, text, "en", None if text is None else len(text))
        for i, text in expected.items()
    }
    pieces = collect_by_id(corpus_pipeline.pack_sequences(spark, docs_df, city))
    decoded = {
        i: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for i, row in pieces.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in expected.items()}


def test_pipeline_drops_toxic_and_duplicate_documents(
    spark, city, stored_texts, stored_labels
):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, city).select("doc_id").collect()
    }
    assert len({stored_texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    retention_rate = (
        stored_labels.doc_id.isin(packed_ids).groupby(stored_labels.toxic).mean()
    )
    assert retention_rate[0] > 0.85 and retention_rate[1] < 0.25


def test_cli_writes_sequences_and_refuses_to_overwrite_output(
    spark, tmp_path, monkeypatch, tokenizer
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    make_documents_df(spark, ["one two three", "four"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"]
    corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert (sequence.doc_ids, sequence.offsets) == ([0, 1], [0, 4])
    expected = [
        *tokenizer.encode("one two three").ids,
        0,
        *tokenizer.encode("four").ids,
        0,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_empty_tables_produce_no_sequences(spark, city, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{city}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
