from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from hallscope.llm.__main__ import QUERIES, main
from hallscope.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    library,
    make_random_text,
)


def with_metadata(df):
    return df.selectExpr(
        "*", "'en' AS lang", "CAST(NULL AS STRING) AS source", "0L AS n_chars"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {n: make_random_text(n, 80) for n in range(200)} | {
        200: make_random_text(200, 20_000)
    }
    low_quality_docs = {
        n: make_random_text(n, 80).replace(" ", "### ") for n in range(300, 320)
    }
    defective_docs = {
        400: "too short",
        401: None,
        402: clean_docs[5],
        403: replace_words(clean_docs[200], 7),
    }
    defective_docs[404] = f"{make_random_text(404, 60)} {clean_docs[6]}"
    input_df = with_metadata(
        documents(spark, list((clean_docs | low_quality_docs | defective_docs).items()))
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1) for n in range(180)] + [(n, 0) for n in range(300, 310)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    texts = {
        doc_id: library(BYTE_TOKENIZER).decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == clean_docs | {404: f"{make_random_text(404, 60)} "}


@pytest.mark.parametrize("number, n_kept", [(0, 5), (1, 8), (2, 12)])
def test_filter_stages_handle_edge_case_rows_and_empty_input(
    spark, small_data, number, n_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    input_df = with_metadata(documents(spark, EDGE_CASE_ROWS))
    filtered_df = stage(spark, input_df, small_data)
    assert filtered_df.dtypes == input_df.dtypes and filtered_df.count() == n_kept
    assert stage(spark, input_df.limit(0), small_data).count() == 0


def test_passage_removal_updates_n_chars_and_packing_handles_edge_case_rows(
    spark, small_data
):
    input_df = with_metadata(
        documents(spark, [*EDGE_CASE_ROWS, (8, f"é {make_random_text(7, 120)}")])
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, input_df, small_data)
    assert deduplicated_df.filter("doc_id = 8").select("text", "n_chars").collect() == [
        ("é ", 2)
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, deduplicated_df, small_data)
        .filter("start = 0")
        .count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert (
        corpus_pipeline.pack_sequences(
            spark, deduplicated_df.limit(0), small_data
        ).count()
        == 0
    )


def test_cli_exposes_all_queries(spark, small_data, tmp_path):
    main(["chat_perspectives", "--data", small_data, "--save", f"{tmp_path}/out"])
    assert len(QUERIES) == 10 and spark.read.parquet(f"{tmp_path}/out").count() > 0
