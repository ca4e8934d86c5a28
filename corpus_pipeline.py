"""Prepare a training corpus: quality filtering, line and document deduplication, decontamination, and source mixing.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains ``labels``
and ``benchmark``. All stages except the last preserve the input columns. Rows with a null ``doc_id`` are dropped, rows
are deduplicated by ``doc_id``, null text is treated as empty, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velotally.llm import decontamination, lines, mixing, near_duplicates, quality
from velotally.llm.queries import SOURCE_WEIGHTS
from velotally.llm.tables import deduplicate_by_doc_id, read_table, materialize_result
from velotally.session import build_session
from velotally.storage.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the cutoffs calibrated on the labels."""
    return quality.calibrate_and_filter(
        deduplicate_by_doc_id(docs), read_table(spark, data_dir, "labels")
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    return lines.remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``position`` giving the training order."""
    sizes_df = mixing.document_sizes(docs)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, mixing.build_fair_queue(sizes_df, targets_df))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the prepared corpus to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
