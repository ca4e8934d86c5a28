"""Test the built-in reports on the sample tables against SQL, pure Python or held-out labels."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tests.llm import test_near_duplicates, test_quality, test_repeats
from tests.llm.support import (
    collect_sorted_by_id,
    plain_words,
    spaced_words,
    with_clashing_columns,
)
from tests.support.comparing import assert_same_table
from velotally.llm import queries
from velotally.llm.expected import expected_sql
from velotally.llm.licenses import PHRASES
from velotally.llm.tables import read_table, store

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def labels(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_leaks", "near_duplicate_groups"]
)
def test_report_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(expected_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_license_report(spark, folder, texts):
    rows = collect_sorted_by_id(queries.license_report(spark, folder))
    for row, words in zip(rows, map(plain_words, texts), strict=True):
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert row[1:6] == (
            len(words),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in rows}


def test_quality_report(spark, folder, texts, labels):
    rows = collect_sorted_by_id(queries.quality_report(spark, folder))
    assert [row[1:6] for row in rows] == [
        tuple(test_quality.counts_of(text).values())[:5] for text in texts
    ]
    evaluated_rows = [
        row
        for row in rows
        if row.doc_id in labels and row.risk_bound and not row.base_failed
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id]["quality"], row.kept) for row in evaluated_rows
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]


def test_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in test_repeats.brute_force_repeats(
            texts, 100
        )
    ]
    assert (
        list(map(tuple, collect_sorted_by_id(queries.repeated_passages(spark, folder))))
        == expected
    )


def test_source_mix(spark, folder, texts):
    mix_pdf = queries.source_mix(spark, folder).toPandas().sort_values("doc_id")
    assert mix_pdf["size"].tolist() == [len(spaced_words(text)) for text in texts]
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs() <= source_stats["size"]
    ).all()


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scores_df.where("held_out").collect()
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_pipeline_applies_every_stage(spark, data_root):
    folder = str(data_root / "sf0.001")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == [
        *read_table(spark, folder, "documents").columns,
        "epoch",
        "position",
    ]
    rows = mixed_df.collect()
    texts_by_id = {row.doc_id: row.text for row in rows}
    passed_ids = {
        row.doc_id
        for row in queries.quality_report(spark, folder).where("kept").collect()
    }
    assert set(texts_by_id) < passed_ids and len(texts_by_id) > len(passed_ids) / 2
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len({row.position for row in rows}) == len(rows) > len(texts_by_id)
    lines = [
        line
        for text in texts_by_id.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(set(lines)) == len(lines)
    assert not any(
        n_links
        for *_, n_links in test_near_duplicates.brute_force_near_duplicates(
            texts_by_id.values(), 0.8
        )
    )
    corpus = " | ".join(" ".join(plain_words(text)) for text in texts_by_id.values())
    for words in map(
        plain_words, pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ):
        assert not any(
            " ".join(words[start : start + 10]) in corpus
            for start in range(len(words) - 9)
        )


def test_pipeline_drops_exact_duplicates_containing_short_line(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.001")
    originals_df = read_table(spark, folder, "documents").withColumn(
        "text", concat("text", lit("\nThe end."))
    )
    id_offset = originals_df.select(F.max("doc_id")).first()[0] + 1
    duplicates_df = originals_df.withColumn("doc_id", col("doc_id") + id_offset)
    originals_df.union(duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, folder, name).write.parquet(f"{tmp_path}/{name}.parquet")
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert sum(doc_id >= id_offset for doc_id in output_ids) == 0
    assert len(output_ids) > originals_df.count() / 3


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_preserves_extra_columns_on_empty_input(spark, folder, stage):
    empty_df = with_clashing_columns(read_table(spark, folder, "documents")).limit(0)
    result_df = store(stage(spark, empty_df, folder), "stage")
    assert result_df.dtypes[: len(empty_df.columns)] == empty_df.dtypes
    assert result_df.count() == 0
