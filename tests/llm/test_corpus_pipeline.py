"""Test each corpus pipeline stage on synthetic documents, edge cases and the sample dataset."""

import os
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from karvan.llm import queries
from karvan.runtime import materialize
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.conftest import generate_text
from tests.llm.test_packing import encode_texts


def test_stage_outputs_on_synthetic_corpus(spark, documents, data_dir):
    # Synthetic data: clean articles (some sharing a footer), low-quality text, a near-duplicate and a mirrored article.
    footer = "\nAll rights are reserved by the publisher."
    clean = [
        (n, generate_text(n, 120) + footer * (n < 10), f"site{n % 6}")
        for n in range(60)
    ]
    low_quality = [
        (100, "Too short."),
        (101, "buy now " * 100),
        (102, " | ".join(generate_text(102, 90).split())),
    ]
    duplicates = [(200, clean[30][1] + " Indeed.", "site1")] + [
        (210 + n, clean[40][1], f"site{n}") for n in range(6)
    ]
    duplicates += [(220, clean[40][1] + "\nMirrored here with thanks.", "site1")]
    docs_df = documents(clean + low_quality + duplicates)
    results = []
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = results

    assert {row.doc_id for row in filtered} == {row[0] for row in clean + duplicates}
    assert {row.doc_id for row in line_deduped} == {*range(60), 200}
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == list(range(60))
    source_counts = Counter(row.source for row in mixed)
    assert [source_counts[f"site{n}"] for n in range(6)] == [20, 8, 17] * 2
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        len(row.ids) == 2 * row.length <= 2 * (1024 - row.offset) for row in packed
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_documents, documents, tiny_dir, name, stage
):
    result_df = stage(spark, odd_documents, tiny_dir)
    empty_df = stage(spark, documents(), tiny_dir)
    assert (
        name == "packing"
        or result_df.dtypes == documents().dtypes
        and result_df.columns == DOCUMENT_COLUMNS
    )
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)

    inputs = odd_documents.select(DOCUMENT_COLUMNS).collect()
    actual = Counter(result_df.collect())
    if name == "packing":
        expected = Counter(
            zip(
                (row.doc_id for row in inputs),
                map(len, encode_texts([row.text for row in inputs])),
            )
        )
        assert (
            Counter((row.doc_id, row.doc_tokens) for row in actual if row.start == 0)
            == expected
        )
    elif name == "mixing":
        # The book holds nearly all the words and is sampled once, so small sources are upsampled to the maximum rate.
        non_blank_rows = [row for row in inputs if plain.split_words(row.text)]
        assert actual == Counter(
            non_blank_rows + [row for row in non_blank_rows if row.source != "books"]
        )
    elif name == "quality_rules":
        assert actual == Counter(
            row for row in inputs if len(plain.split_words(row.text)) >= 50
        )
    else:
        assert actual == Counter(inputs if name == "line_dedup" else set(inputs))


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_is_deterministic_under_task_retries_and_repartitioning(
    spark, tiny_dir, name, stage
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    docs_df = ParquetFolder(spark, tiny_dir)["documents"]
    flaky_df = docs_df.repartition(3).mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert_rows(
        stage(spark, flaky_df, tiny_dir),
        to_sorted_rows(stage(spark, docs_df, tiny_dir)),
    )


def test_pipeline_packs_sequences_densely_and_cli_writes_them(
    spark, tiny_dir, tmp_path
):
    chunks = corpus_pipeline.run(spark, tiny_dir, f"{tmp_path}/stages").collect()
    assert sum(row.length for row in chunks) > 0.97 * 1024 * len(
        {row.sequence_id for row in chunks}
    )

    corpus_pipeline.main(
        [
            f"--data={tiny_dir}",
            f"--warehouse={tmp_path}/stages",
            f"--output={tmp_path}/sequences",
        ]
    )
    written = [
        (row["sequence_id"], len(row["ids"]))
        for row in pq.read_table(tmp_path / "sequences").to_pylist()
    ]
    assert sorted(written) == sorted({(row.sequence_id, 2048) for row in chunks})


def test_restart_skips_completed_stages_unless_input_changes(
    spark, documents, tmp_path, monkeypatch
):
    def stub_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        return docs.filter(
            "raise_error('made-up crash') IS NULL"
            if len(started_stages) == 2
            else "doc_id > 0"
        )

    def run_pipeline():
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").select(
            "doc_id"
        )

    started_stages = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(stub_stage, name)) for name in "abc"]
    )
    documents([(0, "zero"), (1, "one")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(Exception, match="made-up crash"):
        run_pipeline()
    for _ in range(2):
        assert_rows(run_pipeline(), [(1,)])
        assert started_stages == list("abbc")
    documents([(2, "two")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(run_pipeline(), [(1,), (2,)])
    assert started_stages == list("abbcabc")


def test_config_tokenizer_or_mtime_change_reruns_from_affected_stage(
    spark, documents, tmp_path, monkeypatch
):
    def stub_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        return docs

    def run_and_record_stages() -> list[str]:
        started_stages.clear()
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        return started_stages

    started_stages = []
    stage_names = ["line_dedup", "mixing", "packing"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stub_stage, name)) for name in stage_names],
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    (tokenizer_path := tmp_path / queries.TOKENIZER_NAME).write_text(
        "a made-up tokenizer"
    )
    for table in ("documents", "labels"):
        pq.write_table(documents([(1, "one")]).toArrow(), tmp_path / f"{table}.parquet")
    assert run_and_record_stages() == stage_names
    monkeypatch.setitem(queries.MIX, "volume", 0.5)
    assert run_and_record_stages() == stage_names[1:]
    tokenizer_path.write_text("another made-up tokenizer")
    assert run_and_record_stages() == stage_names[2:]
    os.utime(tmp_path / "labels.parquet", (0, 0))
    assert run_and_record_stages() == stage_names
    assert run_and_record_stages() == []
