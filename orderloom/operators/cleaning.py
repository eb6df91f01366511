"""End-to-end cleaning pipeline, from raw rows to orders with revenue and fraud flags.

Deduplication is the only step that shuffles full rows. Its result is parsed and staged once; the
medians, the fraud threshold and all downstream queries read only the columns they need from that table.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.operators import rows
from orderloom.operators.fills import FillValues, InitialAggregates, fill_table
from orderloom.operators.outliers import flag_fraud, compute_revenue_thresholds
from orderloom.scaling.staging import collect_as_constant, stage
from orderloom.schema import (
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    all_columns,
    require_columns,
)

log = logging.getLogger(__name__)

DERIVED_COLUMNS = ("revenue", "is_fraud", "order_month", "order_hour")

_AUDIT_COLUMNS = ("_copies", "_recased", "_unknown_region", "_impossible_discount")
# Aggregates over the deduplicated rows. Those after ``final_rows`` count only rows with a positive quantity.
STAGE_COUNTS = {
    "raw_rows": "coalesce(sum(_copies), 0)",
    "duplicates_removed": "coalesce(sum(_copies - 1), 0)",
    "qty_rows_removed": "count_if(qty IS NULL OR qty <= 0)",
    "final_rows": "count_if(qty > 0)",
    "products_recased": "count_if(qty > 0 AND _recased)",
    "unknown_regions": "count_if(qty > 0 AND _unknown_region)",
    "missing_prices": "count_if(qty > 0 AND unit_price IS NULL)",
    "prices_not_positive": "count_if(qty > 0 AND unit_price <= 0)",
    "impossible_discounts": "count_if(qty > 0 AND _impossible_discount)",
    "discounts_filled": "count_if(qty > 0 AND discount IS NULL)",
}


class DataQualityError(ValueError):
    """Raised in strict mode when orders violate a data quality rule."""


def _standardize_distinct(
    raw: DataFrame, rules: CleaningRules, originals: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and standardize rows, recording the changes in ``_AUDIT_COLUMNS``."""
    with_originals = raw.withColumns({f"raw_{name}": col(name) for name in originals})
    flagged = rows.parse_numbers(
        rows.count_copies(with_originals, "_copies"), rules=rules
    ).withColumns(
        {
            "_spelling": col("product"),
            "_unknown_region": col("region") == rules.unknown_region,
            "_impossible_discount": col("discount") > rules.max_discount,
        }
    )
    standardized = rows.standardize(flagged, rules, rows.build_spelling_lookup(raw))
    changes = {f"raw_{name}": _original_if_lost(name) for name in originals}
    changes["_recased"] = col("product") != col("_spelling")
    return standardized.withColumns(changes).drop("_spelling")


def _original_if_lost(name: str) -> Column:
    original = col(f"raw_{name}")
    return when(
        isnull(name) if name in NUMERIC_COLUMNS else original != col(name), original
    )


class Cleaning:
    """A single cleaning run. Downstream stages are computed on first access and memoized.

    With ``by``, each group (e.g. a shop's file or a daily batch) is cleaned independently, with its
    own medians and threshold. With ``strict``, non-positive prices fail the run; otherwise they are
    logged and kept.

    Each column in ``originals`` gets an extra ``raw_<name>`` column. It holds the raw value where a name
    was changed or a number needs imputation, and is null otherwise.
    """

    def __init__(
        self,
        raw: DataFrame,
        *,
        by: Sequence[str] = (),
        rules: CleaningRules = DEFAULT_RULES,
        strict: bool = False,
        originals: Sequence[str] = (),
    ):
        require_columns(raw, [*ORDER_COLUMNS, *by])
        self.by = tuple(by)
        self.rules = rules
        self._distinct = stage(
            _standardize_distinct(raw, rules, originals), "distinct-orders"
        )
        self._extra_columns = all_columns(
            self._distinct.drop(*ORDER_COLUMNS, *DERIVED_COLUMNS, *_AUDIT_COLUMNS)
        )
        counts = {name: expr(count_sql) for name, count_sql in STAGE_COUNTS.items()}
        self._first_pass = InitialAggregates(self._distinct, by, **counts)
        self.counts = self._first_pass.sums
        """What each stage removed or found, over the whole input; see ``STAGE_COUNTS``."""
        self._report(strict)

    @cached_property
    def kept(self) -> DataFrame:
        """Deduplicated rows with a positive quantity, standardized but not yet imputed."""
        return self._distinct.where(col("qty") > 0).drop(*_AUDIT_COLUMNS)

    @cached_property
    def fills(self) -> FillValues:
        """Medians used to impute missing values in these and subsequent orders."""
        return self._first_pass.fills()

    @cached_property
    def priced(self) -> DataFrame:
        """Cleaned orders without ``is_fraud``, which avoids the extra pass to compute the threshold."""
        derived = [name for name in DERIVED_COLUMNS if name != "is_fraud"]
        return self.filled.select(*ORDER_COLUMNS, *derived, *self._extra_columns)

    @cached_property
    def thresholds(self) -> DataFrame:
        """Thresholds used to flag fraud; see ``compute_revenue_thresholds``."""
        thresholds = compute_revenue_thresholds(
            self.filled, self.by, self.rules.fraud_multiplier
        )
        return thresholds if self.by else collect_as_constant(thresholds)

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders: the order columns, ``DERIVED_COLUMNS``, then any extra input columns."""
        flagged = flag_fraud(self.filled, self.thresholds, self.by)
        return flagged.select(*ORDER_COLUMNS, *DERIVED_COLUMNS, *self._extra_columns)

    @cached_property
    def filled(self) -> DataFrame:
        """Like ``priced``, with ``SOURCE_COLUMNS`` recording the source of each imputed value."""
        fill_values = (
            self.fills
            if self._first_pass.needs_overall_price
            else self._first_pass.product_fills()
        )
        imputed = fill_table(self.kept, fill_values, self.rules.fallback_discount)
        return rows.with_calendar_parts(rows.with_revenue(imputed))

    def stage_counts(self, *keys: str) -> DataFrame:
        """Compute ``STAGE_COUNTS`` grouped by ``keys``."""
        return self._distinct.groupBy(*keys).agg(
            *[expr(count_sql).alias(name) for name, count_sql in STAGE_COUNTS.items()]
        )

    def _report(self, strict: bool) -> None:
        counts = self.counts
        for name, count in counts.items():
            log.info("%s: %d", name, count)
        if counts["prices_not_positive"]:
            message = f"price_positive: {counts['prices_not_positive']} given prices are 0 or less"
        elif counts["missing_prices"] == counts["final_rows"] > 0:
            message = "price_present: no order has a readable price"
        else:
            return
        if strict:
            raise DataQualityError(message)
        log.warning(message)


def clean_orders(
    raw: DataFrame,
    *,
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate, drop invalid quantities, standardize names, impute missing values, add revenue and flag fraud."""
    return Cleaning(raw, by=by, rules=rules, strict=strict).orders


def valid_unfilled_orders(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``Cleaning.kept`` as a lazy plan, for jobs that read them once and need no imputation."""
    deduplicated = rows.drop_duplicate_rows(require_columns(raw))
    return rows.standardize_valid(deduplicated, rules, rows.build_spelling_lookup(raw))
