"""Cleaning audit reports: rejected rows, imputed values and data quality checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.numbers import to_cents, ratio_if_positive, sum_money_or_zero
from orderloom.functions.text import title_case
from orderloom.operators import rows
from orderloom.operators.cleaning import Cleaning, DataQualityError
from orderloom.operators.outliers import flag_fraud
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint, prevent_filter_pushdown
from orderloom.schema import ORDER_COLUMNS, all_columns, require_columns

_AUDITED_COUNTS = (
    "raw_rows",
    "duplicates_removed",
    "qty_rows_removed",
    "unknown_regions",
    "missing_prices",
    "impossible_discounts",
    "final_rows",
)


def _aggregate_and_unpivot(
    df: DataFrame, name_col: str, value_col: str, metrics: dict[str, Column]
) -> DataFrame:
    """Aggregate in a single pass and unpivot to one row per metric."""
    totals = df.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return totals.unpivot([], list(metrics), name_col, value_col)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Return the distinct raw rows that cleaning drops at least once, with the rejection reason and counts."""
    counted = rows.count_copies(require_columns(raw)).withColumn(
        "_qty", rows.number(raw, "qty")
    )
    reason = (
        when(isnull("qty"), "qty_missing")
        .when(isnull("_qty"), "qty_unreadable")
        .when(col("_qty") <= 0, "qty_not_positive")
        .otherwise("duplicate")
    )
    dropped_count = col("copies") - when(col("_qty") > 0, 1).otherwise(0)
    return (
        prevent_filter_pushdown(counted)
        .select(
            *all_columns(raw),
            reason.alias("reason"),
            "copies",
            dropped_count.alias("dropped"),
        )
        .where(col("dropped") > 0)
    )


def product_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw product spelling with its title-case name, row count and that name's number of variants."""
    spellings = (
        drop_null_keys(raw, "product")
        .groupBy(col("product").alias("raw_product"))
        .count()
    )
    normalized = checkpoint(
        spellings.withColumn("product", title_case(col("raw_product")))
    ).frame
    variant_counts = checkpoint(
        normalized.groupBy("product").agg(count("*").alias("spellings"))
    )
    return lookup_join(normalized, variant_counts, ["product"]).select(
        "raw_product", "product", col("count").alias("raw_rows"), "spellings"
    )


def repaired_values(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per imputed price or discount, with its raw value, new value and source."""
    imputed = Cleaning(raw, rules=rules, originals=["unit_price", "discount"]).filled

    def build_repair_struct(
        field: str, source_col: str, out_of_range: Column
    ) -> Column:
        reason = (
            when(isnull(f"raw_{field}"), "missing")
            .when(out_of_range, f"above_{rules.max_discount:g}")
            .otherwise("unreadable")
        )
        return struct(
            lit(field).alias("field"),
            col(f"raw_{field}").cast("string").alias("raw_value"),
            reason.alias("reason"),
            col(field).alias("new_value"),
            col(source_col).alias("source"),
        )

    repairs = array(
        build_repair_struct("unit_price", "_price_source", lit(False)),
        build_repair_struct(
            "discount",
            "_discount_source",
            rows.number(imputed, "raw_discount").isNotNull(),
        ),
    )
    return (
        imputed.where(isnotnull("_price_source") | isnotnull("_discount_source"))
        .select("order_id", "product", "order_date", inline(repairs))
        .where(isnotnull("source"))
    )


def cleaning_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return ten ``metric, value`` rows counting what each stage removed or repaired."""
    run = Cleaning(raw, rules=rules, originals=["product"])
    counts = {name: lit(run.counts[name]).cast("long") for name in _AUDITED_COUNTS}
    counts["fraud_rows"] = count_if("is_fraud")
    # Wrap the product in a struct so that null counts as a distinct value.
    product_counts = {
        "products_before": count("*"),
        "products_after": count_distinct(struct("product")),
    }
    spellings = run.kept.select("raw_product", "product").distinct()
    stage_metrics = _aggregate_and_unpivot(run.orders, "metric", "value", counts)
    return stage_metrics.union(
        _aggregate_and_unpivot(spellings, "metric", "value", product_counts)
    )


def violation_counts(rules: CleaningRules) -> dict[str, Column]:
    """Return aggregate expressions that count the cleaned orders violating each rule."""
    conditions = {
        "price_present": isnull("unit_price"),
        "price_positive": col("unit_price") <= 0,
        "discount_present": isnull("discount"),
        "discount_at_most_100": col("discount") > 100,
        "region_known": col("region") == rules.unknown_region,
    }
    return {rule: count_if(is_violation) for rule, is_violation in conditions.items()}


def quality_checks(
    run: Cleaning, min_removed: int = 0, subtotals: DataFrame | None = None
) -> DataFrame:
    """Return seven ``rule, violations, passed`` rows for a cleaning run.

    Five rules count violating orders, or sum the per-group ``violation_counts`` in ``subtotals`` if given.
    The other two report the shortfall if fewer than ``min_removed`` duplicates or invalid quantities
    were removed, for inputs that are known to contain some.
    """
    violations = violation_counts(run.rules)
    if subtotals is not None:
        violations = {rule: zeroifnull(F.sum(rule)) for rule in violations}
    for rule, metric in {
        "min_duplicates": "duplicates_removed",
        "min_bad_qty": "qty_rows_removed",
    }.items():
        violations[rule] = lit(max(min_removed - run.counts[metric], 0)).cast("long")
    checks = _aggregate_and_unpivot(
        run.priced if subtotals is None else subtotals, "rule", "violations", violations
    )
    return checks.withColumn("passed", col("violations") == 0)


def enforce_quality_checks(checks: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the failed ``quality_checks`` rules, if any."""
    failed_checks = checks.where(~col("passed")).collect()
    if failed_checks:
        details = ", ".join(
            f"{check.rule} ({check.violations})" for check in sorted(failed_checks)
        )
        raise DataQualityError(f"quality checks failed: {details}")


def order_id_conflicts(orders: DataFrame) -> DataFrame:
    """Return duplicate ids in cleaned orders, with the differing columns and potentially double-counted revenue.

    Duplicate ids are found first, using only the id column. If they are few enough to broadcast,
    only their rows are shuffled.
    """
    candidates = drop_null_keys(orders, "order_id")
    duplicate_ids = checkpoint(
        candidates.groupBy("order_id").count().where("count > 1").drop("count")
    )
    if duplicate_ids.broadcastable:
        candidates = lookup_join(candidates, duplicate_ids, ["order_id"], "semi")

    def has_conflict(name: str) -> Column:
        # Fixed-width hashes avoid a sort-based aggregation and treat null as a distinct value.
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    differing_columns = [
        when(has_conflict(name), name) for name in ORDER_COLUMNS if name != "order_id"
    ]
    excess_cents = F.sum(to_cents("revenue")) - F.max(to_cents("revenue"))
    return (
        candidates.groupBy("order_id")
        .agg(
            count("*").alias("order_rows"),
            concat_ws(",", *differing_columns).alias("differing"),
            sum_money_or_zero("revenue").alias("total_revenue"),
            (zeroifnull(excess_cents) / 100.0).alias("excess_revenue"),
        )
        .where("order_rows > 1")
    )


def imputation_impact(run: Cleaning) -> DataFrame:
    """Break down each region's rows, fraud flags and revenue by imputed field: price, discount, both or none."""
    price = isnotnull("_price_source")
    discount = isnotnull("_discount_source")
    imputed_fields = (
        when(price & discount, "both").when(price, "price").when(discount, "discount")
    )
    flagged = flag_fraud(run.filled, run.thresholds, run.by)
    breakdown = (
        drop_null_keys(flagged, "region")
        .groupBy("region", imputed_fields.otherwise("none").alias("filled"))
        .agg(
            count("*").alias("order_rows"),
            count_if("is_fraud").alias("fraud_count"),
            sum_money_or_zero("revenue").alias("revenue"),
        )
    )
    region_cents = F.sum(to_cents("revenue")).over(Window.partitionBy("region"))
    return breakdown.withColumn(
        "revenue_share", ratio_if_positive(to_cents("revenue"), region_cents)
    )
