"""Predefined reports that each run one operator with default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    greatest,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from velotally.llm import (
    decontamination,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    repeats,
    toxicity,
    urls,
)
from velotally.llm.tables import create_literal_table, read_table, store
from velotally.operators.joins import join_lookup

# Rows of (host, path, verdict).
SITE_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)

# URL patterns for pages that rarely contain prose: ads, gambling, accounts, downloads, tracking and pagination.
BLOCKED_PATTERNS = (
    "||ads.",
    "/ads/",
    "/banner/*/click^",
    "^casino^",
    "/wp-admin/",
    "/login^",
    "/cart^",
    ".exe|",
    ".zip|",
    "^sessionid=",
    "^utm_source=",
    "^page=*&ref=",
)

SOURCE_WEIGHTS = (1, 2, 3)
HELD_OUT_ONE_IN = 5


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license phrases and labels per document. ``score`` is the maximum containment, or 1 on a phrase match."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(
            (size("phrases") > 0).cast("double"), array_max("notices.containment")
        ).alias("score"),
        size("notices").cast("bigint").alias("n_notices"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its language's calibrated cutoffs."""
    metrics = quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    cutoffs = quality.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels"))
    return quality.evaluate_rules(metrics, cutoffs).select(
        "doc_id",
        *(f"counts.{name}" for name in quality.BASE_COUNTS),
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "risk_bound",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate spans (100+ bytes) removed from each document, with a digest of the remaining text."""
    return repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with its source's size and target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    allocations = mixing.build_fair_queue(sizes, targets).groupBy("doc_id")
    allocations = allocations.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return (
        join_lookup(sizes, targets, ["source"])
        .join(store(allocations, "taken"), "doc_id", "left")
        .fillna({"taken": 0})
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    in_holdout = crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        documents, read_table(spark, data_dir, "labels").where(~in_holdout)
    )
    score = toxicity.score_toxicity(spark, col("text"), model).alias("score")
    scored = documents.select("doc_id", in_holdout.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching site ``rule``, falling back to a blocked ``pattern``."""
    sites = urls.build_site_rules(
        create_literal_table(
            spark, SITE_RULES, "host string, path string, verdict string"
        )
    )
    blocklist = [(pattern, urls.BLOCK) for pattern in BLOCKED_PATTERNS]
    patterns = urls.build_pattern_rules(
        create_literal_table(spark, blocklist, "pattern string, verdict string")
    )
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), sites.unionByName(patterns)
    ).select(
        "page_id",
        "host",
        "path",
        when(col("kind") == urls.SITE, col("rule")).alias("rule"),
        "verdict",
        when(col("kind") == urls.PATTERN, col("rule")).alias("pattern"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and link count."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that match an earlier line exactly or within edit distance 2."""
    return lines.dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("row")
