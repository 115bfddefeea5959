"""Reports for each pipeline step: the corpus, labels, splits and service."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from acuity.levels import SPLITS
from acuity.operators import (
    datasets,
    features,
    inspection,
    labeling,
    lengths,
    profiling,
    traffic,
)
from acuity.sources.csv import write_csv

Reports = Mapping[str, DataFrame]


def build_corpus_reports(
    raw_df: DataFrame, conditions_df: DataFrame, stop_words: tuple[str, ...]
) -> Reports:
    """Profile the raw corpus. Word counts and top terms are computed from the train file only."""
    train_df = raw_df.where("source_file = 'train'")
    return {
        "summary": profiling.summarize_corpus(raw_df, conditions_df),
        "files": profiling.profile_source_files(raw_df, conditions_df),
        "conditions": profiling.condition_shares(raw_df, conditions_df),
        "labels_per_text": profiling.label_multiplicity(raw_df),
        "file_overlap": profiling.file_overlap(raw_df),
        "lengths": lengths.describe_lengths(train_df),
        "length_histogram": lengths.word_count_histogram(train_df),
        "length_boxes": lengths.word_count_box_plot_stats(
            train_df, ["condition_label"]
        ),
        "token_histogram": lengths.token_count_histogram(raw_df),
        "truncation": labeling.truncation_by_limit(raw_df),
        "top_words": features.top_terms(train_df, stop_words, n_words=1),
        "top_phrases": features.top_terms(train_df, stop_words, n_words=2),
    }


def label_reports(labeled: DataFrame) -> Reports:
    """Build quality reports for the teacher's labels. A missing `row_id` column is derived by hashing the text."""
    if "row_id" not in labeled.columns:
        labeled = labeled.selectExpr("xxhash64(medical_abstract) AS row_id", "*")
    return {
        "audit": inspection.audit_labels(labeled),
        "levels": inspection.class_shares(labeled),
        "confidence": inspection.describe_confidence(labeled),
        "confidence_boxes": inspection.confidence_boxes(labeled),
        "score_histograms": inspection.score_histograms(labeled),
        "thresholds": labeling.sweep_thresholds(labeled),
        "levels_by_condition": inspection.levels_by_condition(labeled),
        "extreme_scores": inspection.extreme_rows(labeled),
        "least_confident": inspection.least_confident_rows(labeled),
        "most_confident": inspection.most_confident_rows(labeled),
        "borderline": inspection.borderline_rows(labeled),
    }


def split_reports(splits: DataFrame) -> Reports:
    """Build data quality, stratification and leakage reports for the splits."""
    return {
        "checks": datasets.check_datasets(
            datasets.group_by_split(splits), for_training=["train"]
        ),
        "profile": datasets.profile_datasets(
            splits.withColumnRenamed("split", "dataset"), SPLITS
        ),
        "levels": datasets.count_levels_by_split(splits),
        "leakage": datasets.count_split_overlap(splits),
    }


def service_reports(log: DataFrame) -> Reports:
    """Build the dashboard panels and time series from a request log."""
    return {
        "panels": traffic.compute_panel_values(log),
        "requests": traffic.count_requests(log),
        "durations": traffic.count_durations(log),
        "endpoint_series": traffic.endpoint_series(log),
        "error_series": traffic.error_series(log),
        "hourly_latency": traffic.estimate_hourly_latency(log),
        "warm_latency": traffic.warm_latency(log),
    }


def write_reports(reports: Reports, folder: str) -> list[str]:
    """Write each report as a CSV dataset and return the output paths."""
    paths = {name: f"{folder}/{name}.csv" for name in reports}
    for name, path in paths.items():
        write_csv(reports[name], path)
    return list(paths.values())
