"""Corpus processing jobs with production parameters.

Each job takes a SparkSession and an input directory. The directory contains `documents` (doc_id,
text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id, text) and `pages`
(page_id, url, html), each stored as `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from billwright.llm.decontamination import MatchRule, mark_contamination
from billwright.llm.jaccard_join import group_near_duplicates
from billwright.llm.line_dedup import remove_repeated_lines
from billwright.llm.mixing import cycled_weights, plan_mix
from billwright.llm.page_differencing import extract_main_text
from billwright.llm.quality_classifier import score_quality, train_quality_model
from billwright.llm.quality_rules import apply_quality_rules, calibrate_cutoffs
from billwright.llm.substring_dedup import remove_repeated_passages

SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars", "n_shared_lines"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and language cutoffs."""
    docs = _documents(spark, input_dir, "lang")
    cutoffs = calibrate_cutoffs(docs, read_table(spark, input_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(docs, cutoffs)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a quality model and score each document, holding out 20% of labels for evaluation."""
    docs = _documents(spark, input_dir)
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality_model(
        docs, read_table(spark, input_dir, "labels").filter(~is_holdout)
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report where they were seen."""
    return remove_repeated_lines(_documents(spark, input_dir))


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return removal stats and a hash of the remaining words."""
    deduped = remove_repeated_passages(_documents(spark, input_dir), window=35)
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    grouped = group_near_duplicates(
        _documents(spark, input_dir), shingle_words=3, threshold=0.9
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, input_dir, "benchmark")
    marked = mark_contamination(
        _documents(spark, input_dir), benchmark, MatchRule(window=13)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate words per document for a data mix of 150% of the corpus, capped at two epochs."""
    docs = _documents(spark, input_dir, "source")
    weights = cycled_weights(docs, SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights, budget=1.5, max_epochs=2, cut_last=True)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _documents(spark: SparkSession, input_dir: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
