import numpy as np

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    clean_texts = {doc_id: generate_text(doc_id, 400) for doc_id in range(20)}
    passage = generate_text(50, 100)
    long_text = generate_text(51, 20_000)
    dirty_texts = {
        20: generate_text(20, 200).replace(" ", "### "),
        21: clean_texts[0],
        22: long_text,
        23: f"{long_text} again",
        24: f"{generate_text(24, 200)}A{passage}B",
        25: f"{generate_text(25, 200)}C{passage}D",
        # The email address is synthetic test data.
        26: f"{generate_text(26, 200)} ada@example.org",
        None: generate_text(27, 200),
        **dict(enumerate(EDGE_CASE_TEXTS, 30)),
    }
    rows = [
        (i, text, None, "hot", None)
        for i, text in [*(clean_texts | dirty_texts).items(), (1, clean_texts[1])]
    ]
    labels_df = table(
        spark, [(doc_id, 1, 0) for doc_id in (*range(10), 22)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    conflicting_columns = "kept original removed spans row ids"
    docs = input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), conflicting_columns
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))

    expected = clean_texts | {i: dirty_texts[i] for i in (22, None)}
    expected |= {i: dirty_texts[i].replace(passage, "") for i in (24, 25)}
    expected[26] = dirty_texts[26].replace("ada@example.org", "[EMAIL]")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pii")).collect(),
        [
            (i, text, None, "hot", len(text), *["other"] * 6)
            for i, text in expected.items()
        ],
    )
    token_ids_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in docs.orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text).ids, 1] for i, text in expected.items()
    }


def test_removes_repeats_over_fifty_words_and_drops_documents_left_too_short(spark):
    short_words = [a + b for a in "bcdfghjklm" for b in "aeiouy"]
    passage = " ".join(short_words[:51])
    line = " ".join(f"x{word}" for word in short_words[:50])
    assert len(passage) < len(line) < 400
    texts = {
        1: f"{generate_text(1, 60)} 1\n{passage}\n2 {line}",
        2: f"{line} 3 {passage} 4 {generate_text(2, 60)}",
        3: f"{generate_text(3, 48)} 5\t{passage}",
        4: f"{generate_text(4, 49)} 6\r{passage}",
        5: "short but not cut",
        6: None,
    }
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, list(texts.items())), ""
    )
    assert dict(deduped_df.collect()) == {
        doc_id: text and text.replace(passage, "")
        for doc_id, text in texts.items()
        if doc_id != 3
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
