"""Job entry points: each reads the tables it needs from a data folder and returns a DataFrame.

A data folder holds one parquet file (or folder) per table, named
``<table>.parquet``: ``attribute_values``, ``unit_dictionary``,
``attribute_changes`` and ``prior_results``.  Every job reads whole tables.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaners as C
from ..operators import prepare as P
from ..operators import units as U
from ..operators.engine import CleanOptions, run_engine
from ..sources import io
from . import catalog, data_types, history, similarity
from . import changes as CH
from . import reports as R
from .common import cut_lineage
from .prior import compare_with_prior_results as compare_prior


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_attributes(spark, table_path(data_dir, "attribute_values"))


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_units(spark, table_path(data_dir, "unit_dictionary"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "attribute_changes"))


def prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "prior_results"))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_attributes(attributes(spark, data_dir), units(spark, data_dir))


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows, stored: for reports that read them more than once."""
    return cut_lineage(results(spark, data_dir))


# --- cleaning -----------------------------------------------------------------

def clean_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return results(spark, data_dir)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.review_queue(results(spark, data_dir))


def step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.step_metrics(results(spark, data_dir))


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_text(attributes(spark, data_dir))


def clean_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_quantities(attributes(spark, data_dir), units(spark, data_dir))


def clean_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_threads(attributes(spark, data_dir), units(spark, data_dir))


def clean_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_dimensions(attributes(spark, data_dir), units(spark, data_dir))


def clean_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_ranges(attributes(spark, data_dir), units(spark, data_dir))


def extract_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_quantities(attributes(spark, data_dir))


def evaluate_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.evaluate_quantities(attributes(spark, data_dir))


def format_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.format_magnitudes(attributes(spark, data_dir))


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.standardize_units(attributes(spark, data_dir), units(spark, data_dir))


def unknown_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unknown_units(attributes(spark, data_dir), units(spark, data_dir))


def resolve_unit_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.resolve_unit_dictionary(units(spark, data_dir)).select(
        "spelling", "canonical", "fraction", "spaced")


def split_imperial_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_imperial_threads(attributes(spark, data_dir))


def split_metric_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_metric_threads(attributes(spark, data_dir))


def extract_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_ranges(attributes(spark, data_dir), units(spark, data_dir))


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_ranges(attributes(spark, data_dir), units(spark, data_dir))


def attach_unit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.attach_unit_metadata(attributes(spark, data_dir), units(spark, data_dir))


def render_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_text(attributes(spark, data_dir))


def render_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_fractions(attributes(spark, data_dir), units(spark, data_dir))


def render_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_quantities(attributes(spark, data_dir), units(spark, data_dir))


def render_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.render_ranges(attributes(spark, data_dir), units(spark, data_dir))


def build_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.build_display(attributes(spark, data_dir), units(spark, data_dir))


# --- preparation ----------------------------------------------------------------

def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalize_headers(prior(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    df = attributes(spark, data_dir).select("row_id", "ext_pid", "l3_name", "attribute_name",
                                            "attribute_value")
    return P.normalize_labels(df)


def strip_guard_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = P.strip_guard_prefix(P.normalize_headers(prior(spark, data_dir)))
    return df.select("attribute_value", "value1", "value2", "display_value")


def add_guard_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = P.add_guard_prefix(results(spark, data_dir))
    return df.select("row_id", "part_index", "attribute_value", "value1", "value2", "display_value")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.conform_schema(attributes(spark, data_dir))


def prepare_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_attributes(prior(spark, data_dir))


def reclean_prior_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_attributes(prior(spark, data_dir), units(spark, data_dir))


def read_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributes(spark, data_dir)


def read_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units(spark, data_dir)


# --- reports --------------------------------------------------------------------

def mod_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mod_reason_summary(results(spark, data_dir))


def unit_usage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unit_usage_by_category(results(spark, data_dir))


def conflicting_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conflicting_attribute_values(results(spark, data_dir))


def duplicate_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_attribute_rows(P.prepare_attributes(attributes(spark, data_dir))).select(
        "ext_pid", "l3_name", "attribute_name", "attribute_value", "copies", "first_row_id", "row_ids")


def value_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.value_spelling_variants(P.prepare_attributes(attributes(spark, data_dir)))


def magnitude_stats_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.magnitude_stats_by_attribute(results(spark, data_dir))


def magnitude_quantiles_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.magnitude_quantiles_by_attribute(results(spark, data_dir))


def magnitude_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.magnitude_outliers(stored_results(spark, data_dir))


def thread_size_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.thread_size_catalog(results(spark, data_dir))


def dimension_components_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dimension_components_wide(results(spark, data_dir))


def fraction_display_error(spark: SparkSession, data_dir: str) -> DataFrame:
    internal = C.run_steps(attributes(spark, data_dir), units(spark, data_dir),
                           ("quantity",), keep_internal=True)
    return R.fraction_display_error(internal)


def step_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.step_metrics_by_category(results(spark, data_dir))


def top_raw_values_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_raw_values_per_attribute(attributes(spark, data_dir))


def cleaning_stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cleaning_stability_check(results(spark, data_dir), units(spark, data_dir))


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_label_variants(attributes(spark, data_dir))


def unit_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unit_dictionary_conflicts(units(spark, data_dir))


def unknown_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_unit_report(stored_results(spark, data_dir), units(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.input_quality_report(attributes(spark, data_dir))


def infer_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.infer_missing_units(results(spark, data_dir))


def unit_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unit_spelling_suggestions(results(spark, data_dir), units(spark, data_dir))


def product_review_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_review_priority(results(spark, data_dir))


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_product_groups(stored_results(spark, data_dir))


def approx_distinct_values_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_values_per_attribute(attributes(spark, data_dir))


def sample_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sample_review_rows(results(spark, data_dir))


def product_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_numeric_profile(results(spark, data_dir))


def product_attribute_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_attribute_sheet(results(spark, data_dir))


def category_attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_attribute_coverage(results(spark, data_dir))


# --- change feed ------------------------------------------------------------------

def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.change_feed_dedup(change_feed(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.late_change_report(change_feed(spark, data_dir))


def apply_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.apply_attribute_changes(attributes(spark, data_dir), change_feed(spark, data_dir))


def missing_attributes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.missing_attributes_by_product(results(spark, data_dir))


def unit_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dimensions = spark.read.parquet(table_path(data_dir, "unit_dimensions"))
    return catalog.unit_conversion_report(results(spark, data_dir), dimensions)


# --- catalogue upkeep ---------------------------------------------------------------

def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.attribute_history(attributes(spark, data_dir), change_feed(spark, data_dir), units(spark, data_dir))


def attribute_synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.attribute_synonym_candidates(stored_results(spark, data_dir))


def comparable_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    dimensions = spark.read.parquet(table_path(data_dir, "unit_dimensions"))
    return catalog.comparable_attribute_values(stored_results(spark, data_dir), dimensions)


def similar_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_product_components(results(spark, data_dir))


def suggest_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.suggest_missing_values(stored_results(spark, data_dir))


def near_duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_values(results(spark, data_dir))


def compare_with_prior_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_prior(prior(spark, data_dir), units(spark, data_dir))


def data_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_types.data_type_classifier(stored_results(spark, data_dir))


def attribute_kind_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    dimensions = spark.read.parquet(table_path(data_dir, "unit_dimensions"))
    return catalog.attribute_kind_mismatches(stored_results(spark, data_dir), dimensions)


def catalog_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.catalog_quality_by_day(attributes(spark, data_dir), change_feed(spark, data_dir), units(spark, data_dir))
