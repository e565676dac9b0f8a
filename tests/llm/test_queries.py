"""Tests for the text jobs and corpus pipeline on the test tables, edge-case rows and empty input."""

import pandas as pd
import pytest

import corpus_pipeline
from millwatch.llm import queries, queries_sql
from millwatch.session import run_concurrently, create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, frame, lines, generate_text
from tests.support import assert_same_rows, run_sql

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    "job, table, label, prediction",
    [
        (queries.identified_languages, "documents", "lang", "lang_pred"),
        (queries.learned_quality, "labels", "quality", "predicted"),
    ],
    ids=["languages", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, table, label, prediction
):
    tables = {
        name: pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    result = job(spark, data_dir).toArrow()
    held_out = result.to_pandas().query("held_out").merge(tables[table])
    assert (held_out[label] == held_out[prediction]).mean() > 0.98

    tables[table].loc[tables[table].doc_id.isin(held_out.doc_id), label] = held_out[
        label
    ].min()
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)).toArrow(), result)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = lines(50, 30)
    long_line = generate_text(60, 2000)
    dirty_rows = [
        (100, "\n".join(lines(51, 5) + passage)),
        (101, "\n".join(lines(52, 9) + passage)),
        (102, "\n".join(lines(51, 5) + passage)),
        (103, long_line),
        (104, long_line + " more"),
        (105, "404"),
    ]
    clean_rows = [
        (n, generate_text(n, 100), "en", "src1" if n < 12 else "src0", None)
        for n in range(10, 60)
    ]
    rows = clean_rows + [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in dirty_rows + EDGE_CASE_ROWS
    ]
    frame(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    identified, line_deduped, doc_deduped, mixed = stage_outputs
    ids = [set(output.doc_id.dropna()) for output in stage_outputs]

    assert all(
        tuple(output.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs
    )
    assert (
        len(identified) == len(rows) - 4
        and not ids[0] & {105, 900, 901, 902}
        and set(identified.lang) == {"en"}
    )
    shortened_doc = line_deduped.set_index("doc_id").loc[101]
    assert (
        ids[0] - ids[1] == {102}
        and shortened_doc.n_chars == len(shortened_doc.text) < len(dirty_rows[1][1]) / 2
    )
    assert ids[1] - ids[2] == {104} and len(doc_deduped) == len(line_deduped) - 2
    assert ids[3] <= ids[2] and mixed.doc_id.value_counts()[[10, 11]].tolist() == [2, 2]
    assert (
        pieces.query("piece == 0").doc_id.value_counts().to_dict()
        == mixed.doc_id.value_counts().to_dict()
    )
    assert pieces.groupby("sequence_id").length.sum().max() == 4096


def test_every_stage_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    count_tasks = [
        lambda stage=stage: stage(spark, empty_df, "").count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert run_concurrently(spark, *count_tasks) == [0] * 5
