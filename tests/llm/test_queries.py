"""Tests for the built-in queries and the corpus pipeline, using generated tables."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from sparkrefine.llm import queries
from sparkrefine.llm.quality_rules import apply_quality_rules
from sparkrefine.llm.token_shards import read_token_shards
from sparkrefine.workspace import materialize, get_shared_dir
from tests.llm import corpus, plain, plain_templates
from tests.support.frames import assert_rows, to_multiset
from tests.support.plain_results import table
from tests.support.stops import Stopped, get_file_mtimes, inject_failure


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
    ],
    ids=["passages", "lines", "filters"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in "documents", "labels":
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        actual = query(spark, folder)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


@pytest.fixture(scope="module")
def texts(folder):
    return [(row.doc_id, row.text or "") for row in table(folder, "documents")]


def test_source_mix_matches_sort_based_reference(spark, folder):
    expected = plain.source_mix(
        (row.doc_id, row.text, row.source) for row in table(folder, "documents")
    )
    assert_rows(queries.source_mix(spark, folder).drop("source", "copies"), expected)


def test_contamination_matches_reference(spark, folder, texts):
    benchmark_texts = [item.text for item in table(folder, "benchmark")]
    contaminated = dict(
        plain_templates.contaminated([text for _, text in texts], benchmark_texts)
    )
    assert contaminated
    expected = [
        (doc_id, index in contaminated) for index, (doc_id, _) in enumerate(texts)
    ]
    assert_rows(
        queries.benchmark_contamination(spark, folder).drop("n_passages"), expected
    )


def test_token_ids_and_counts_match_reference_tokenizers(
    spark, folder, texts, monkeypatch
):
    monkeypatch.setattr("sparkrefine.llm.token_shards.TEXT_BYTES_PER_SHARD", 20_000)
    exported_df = queries.token_id_export(spark, folder)
    assert_rows(exported_df, plain.build_export_index(texts))
    assert exported_df.selectExpr("spark_partition_id()").distinct().count() > 12
    encode = plain.load_reference_encoder("piece_bpe_32k.model")
    expected_counts = [
        (doc_id, len(text.encode()), n_tokens := len(encode(text)), n_tokens > 4096)
        for doc_id, text in texts
    ]
    assert_rows(queries.document_token_counts(spark, folder), expected_counts)


def test_near_duplicates_match_reference(spark, folder, texts):
    assert_rows(
        queries.near_duplicates(spark, folder), plain.near_duplicate_groups(texts)
    )


def test_rule_verdicts_match_reference_metrics_and_label_model(spark, folder, texts):
    votes = dict(
        apply_quality_rules(queries.read_documents(spark, folder))
        .select("doc_id", "votes")
        .collect()
    )
    posteriors = dict(zip(votes, plain.compute_posteriors([*votes.values()])))
    actual = queries.rule_verdicts(spark, folder)
    metrics = [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in texts]
    assert_rows(
        actual.drop("quality_probability"),
        [(*row, not row[-1] and posteriors[row[0]] >= 0.5) for row in metrics],
    )
    assert dict(
        actual.select("doc_id", "quality_probability").collect()
    ) == pytest.approx(posteriors, abs=1e-6)


@pytest.fixture
def text_exchanges(monkeypatch, capsys, configure):
    """Record each Exchange of text or whole rows in the plans of Parquet writes, with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_write = DataFrameWriter.parquet
    exchanges = []

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        exchanges.extend(
            columns
            for columns in exchange_inputs
            if re.search(r"\b(?:text|row_*)#", columns)
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return exchanges


def test_stages_consume_previous_output_and_only_last_stage_shuffles_text(
    spark, folder, text_exchanges
):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes and not text_exchanges
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    raw, filtered, deduplicated, decontaminated, mixed = (
        [row[:2] for row in df.collect()] for df in stage_dfs[:-1]
    )

    assert len(text_exchanges) == 1
    assert set(filtered) < {
        row for row in raw if not plain.compute_base_metrics(row[1])[-1]
    } and len(filtered) > 0.7 * len(raw)
    assert to_multiset(row[:1] for row in deduplicated) == to_multiset(
        {row[2:] for row in plain.near_duplicate_groups(filtered)}
    )
    benchmark_texts = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    assert to_multiset(decontaminated) == to_multiset(
        row
        for row in deduplicated
        if not any(item in row[1] for item in benchmark_texts)
    )
    assert len(decontaminated) < len(deduplicated) < len(filtered)
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert_rows(stage_dfs[-1], plain.build_export_index(mixed))


def test_pipeline_handles_edge_case_tables(spark, docs, rows, tmp_path, configure):
    configure({corpus_pipeline.TOKEN_SHARDS_CONFIG_KEY: str(tmp_path / "shards")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, corpus.prose(5)[:200]), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    written_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert written_ids == ({-5, 6, 7, 10, None} if len(rows) > 2 else set())
    assert any(tmp_path.glob("shards/*.ids")) == bool(written_ids)


def test_interrupted_pipeline_resumes_after_last_completed_stage(spark, tmp_path):
    source = tmp_path / "in"
    destination = tmp_path / "out"
    valid_rows = [(doc_id, corpus.prose(doc_id), "web") for doc_id in range(6)]
    docs = corpus.documents(
        spark, [*valid_rows, (6, corpus.prose(1), "web"), (7, "too short", "web")]
    )
    docs.write.parquet(str(source / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, corpus.prose(5)[:200])], "item_id long, text string"
    )
    benchmark.write.parquet(str(source / "benchmark.parquet"))

    # Fail after the shards are written but before their stage completes.
    with inject_failure(
        "sparkrefine.llm.token_shards.read_token_shards"
    ), pytest.raises(Stopped):
        corpus_pipeline.main([str(source), "--destination", str(destination)])
    mtimes_before = get_file_mtimes(destination)
    report = corpus_pipeline.publish(spark, str(source), str(destination)).collect()

    changed_files = {
        file for file, _ in get_file_mtimes(destination).items() ^ mtimes_before.items()
    }
    assert {file.relative_to(destination).parts[0] for file in changed_files} == {
        "token_ids"
    }
    assert [stage.n_rows for stage in report[:3]] == [7, 6, 5]
    mixed_rows = (
        spark.read.parquet(f"{report[3].folder}/rows")
        .select("doc_id", "text")
        .collect()
    )
    shards_df = read_token_shards(spark, f"{report[4].folder}/shards")
    assert_rows(
        shards_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"),
        plain.build_export_index(mixed_rows),
    )

    benchmark.write.parquet(str(source / "benchmark.parquet"), mode="append")
    with inject_failure("corpus_pipeline.keep_good_documents"), pytest.raises(Stopped):
        corpus_pipeline.publish(spark, str(source), str(destination))
