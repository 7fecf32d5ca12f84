"""Payload schema inference and drift detection against the declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc_nulls_first,
    col,
    collect_set,
    concat,
    count,
    exists,
    first,
    get,
    inline,
    lit,
    map_entries,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from bronzeyard.core.skew import look_up
from bronzeyard.functions.json_values import json_shape, parse_all_fields
from bronzeyard.schemas import VERSION_KEY
from bronzeyard.sources.schema_guard import SchemaMismatch


def infer_schemas(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Infer the populated fields and their types from the valid JSON in each group of rows."""
    shape_counts = (
        df.withColumn("fields", parse_all_fields(json_col))
        .where(col("fields").isNotNull())
        .groupBy(*keys, json_shape(col("fields")).alias("shape"))
        .count()
    )
    # Append a null sentinel field to every shape. Its count is the group's total of valid payloads.
    non_null_fields = F.filter("shape", lambda field: field.type.isNotNull())
    field_stats = (
        shape_counts.select(
            *keys, "count", inline(array_append(non_null_fields, lit(None)))
        )
        .groupBy(*keys, col("name").alias("field_name"))
        .agg(
            sort_array(collect_set("type")).alias("types"),
            F.sum("count").alias("texts"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("field_name"))
    types = col("types")
    return field_stats.select(
        *keys,
        "field_name",
        array_join(types, ",").alias("json_types"),
        when(size(types) == 1, get(types, 0))
        .otherwise("string")
        .alias("inferred_type"),
        col("texts").alias("lines_with_value"),
        (col("texts") < first("texts").over(window)).alias("is_nullable"),
        (row_number().over(window) - 1).alias("position"),
    ).where(col("field_name").isNotNull())


def specs_for_undeclared_versions(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Infer field specs for undeclared schema versions, to be reviewed before they are added.

    A field is required if it is non-null in every valid payload. Mixed types fall back to string.
    """
    undeclared = look_up(
        records, specs.select(*VERSION_KEY).distinct(), VERSION_KEY, "anti"
    )
    return infer_schemas(undeclared, "raw_payload_json", VERSION_KEY).select(
        *VERSION_KEY,
        "field_name",
        col("inferred_type").alias("json_type"),
        (~col("is_nullable")).alias("is_required"),
    )


def schema_drift(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Report drift from each payload's schema version, with counts and first and last seen times.

    Records are pre-aggregated by payload shape, so each shape is validated only once.
    """
    spec = struct("field_name", struct("json_type", "is_required"))
    specs_by_field = map_from_entries(collect_set(spec))
    declared_specs = specs.groupBy(*VERSION_KEY).agg(specs_by_field.alias("specs"))
    shape_stats = (
        records.withColumn("fields", parse_all_fields("raw_payload_json"))
        .groupBy(
            "source_system", *VERSION_KEY, json_shape(col("fields")).alias("shape")
        )
        .agg(
            count("*").alias("records"),
            F.min("_ingested_at_utc").alias("first_seen"),
            F.max("_ingested_at_utc").alias("last_seen"),
        )
    )
    return (
        look_up(shape_stats, declared_specs, VERSION_KEY, skewed_like=records)
        .select("*", inline(_drift_issues(col("shape"), col("specs"))))
        .where(col("issue").isNotNull())
        .groupBy("source_system", *VERSION_KEY, "field_name", "issue")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_seen").alias("first_seen_utc"),
            F.max("last_seen").alias("last_seen_utc"),
        )
    )


def check_payloads(records: DataFrame, specs: DataFrame) -> None:
    """Raise ``SchemaMismatch`` if any payload's fields or types don't match its schema version."""
    violation = schema_drift(records, specs).first()
    if violation:
        raise SchemaMismatch(
            violation.field_name, f"of {violation.entity_type} is {violation.issue}"
        )


def _drift_issues(shape: Column, specs: Column) -> Column:
    def build_issue(field_name: Column | str, issue: Column | str) -> Column:
        return struct(lit(field_name).alias("field_name"), lit(issue).alias("issue"))

    def check_observed(field: Column) -> Column:
        spec = try_element_at(specs, field["name"])
        issue = when(spec.isNull(), "undeclared").when(
            field.type != spec.json_type, "wrong_type"
        )
        return build_issue(field["name"], issue)

    def check_required(spec: Column) -> Column:
        has_value = exists(
            shape, lambda f: (f["name"] == spec.key) & f.type.isNotNull()
        )
        return build_issue(
            spec.key, when(spec.value.is_required & ~has_value, "missing")
        )

    return (
        when(shape.isNull(), array(build_issue("", "malformed")))
        .when(specs.isNull(), array(build_issue("", "unknown_version")))
        .otherwise(
            concat(
                transform(shape, check_observed),
                transform(map_entries(specs), check_required),
            )
        )
    )
