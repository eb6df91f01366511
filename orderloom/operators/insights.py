"""Rule-based insights and recommendations from the top and bottom products, regions and time periods."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    grouping,
    inline,
    isnotnull,
    lit,
    lpad,
    nullifzero,
    posexplode,
    rint,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import month_name
from orderloom.functions.numbers import ratio_if_positive, sum_money, sum_money_or_zero
from orderloom.functions.text import plural, format_template
from orderloom.functions.winners import key_of_least, key_of_most
from orderloom.operators import rollup
from orderloom.scaling.staging import checkpoint


@dataclass(frozen=True)
class Fact:
    """A rule that selects the value of ``key`` with the highest or lowest ``measure``."""

    key: str
    measure: str = "revenue"
    most: bool = True
    as_percent: bool = False

    def winner(self) -> Column:
        """Aggregate per-key totals to the key with the highest or lowest measure."""
        agg_fn = key_of_most if self.most else key_of_least
        return agg_fn(col(self.key), col(self.measure))

    def value(self) -> Column:
        """Aggregate per-key totals to the selected key's measure, or its rounded percentage of the total."""
        agg_fn = F.max if self.most else F.min
        extreme_value = agg_fn(when(isnotnull(self.key), col(self.measure))).cast(
            "double"
        )
        if not self.as_percent:
            return extreme_value
        total = sum_money(when(col("_grouped_by") == self.key, col(self.measure)))
        return when(
            extreme_value.isNotNull(),
            zeroifnull(rint(ratio_if_positive(extreme_value, total) * 100)),
        )


FACTS = {
    "top_product": Fact("product"),
    "weakest_product": Fact("product", most=False),
    "most_discounted_product": Fact("product", "mean_discount"),
    "top_region_share": Fact("region", as_percent=True),
    "weakest_region": Fact("region", most=False),
    "fraud_hotspot": Fact("region", "fraud_count"),
    "peak_hour": Fact("order_hour"),
    "best_month": Fact("order_month"),
}
FACT_KEYS = sorted({fact.key for fact in FACTS.values()})

# Report templates, each followed by the names of the values for its placeholders.
SENTENCE_TEMPLATES = {
    "insight": (
        ("{} generated the highest revenue.", "top_product"),
        (
            "{} region contributed {}% of total sales.",
            "top_region_share",
            "top_region_percent",
        ),
        ("Most fraud occurred in {} region.", "fraud_hotspot"),
        ("Peak shopping hour was {}.", "peak_hour"),
        ("{} recorded the highest monthly revenue.", "best_month"),
    ),
    "recommendation": (
        ("Investigate fraudulent transactions in {}.", "fraud_hotspot"),
        ("Boost marketing for {}.", "weakest_product"),
        ("Increase inventory for {}.", "top_product"),
        ("Reduce discounts on {}.", "most_discounted_products"),
        ("Run promotions in {}.", "weakest_region"),
    ),
}
NO_FRAUD_SENTENCES = {
    "insight": "No fraudulent transactions were detected.",
    "recommendation": "Continue regular fraud audit schedules.",
}


def _measure(sales: DataFrame, name: str) -> Column:
    if name == "revenue":
        return sum_money_or_zero("revenue")
    if name == "mean_discount":
        return rollup.mean(sales, "discount")
    return nullifzero(rollup.fraud_count(sales))


def _totals_per_key(
    sales: DataFrame, facts: Sequence[Fact], within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the facts' measures per key in a single scan. ``_grouped_by`` names each row's grouping key.

    ``sales`` holds either cleaned orders or a ``Rollup``'s totals by each of ``FACT_KEYS``.
    """
    keys = sorted({fact.key for fact in facts})
    measures = [
        _measure(sales, name).alias(name)
        for name in sorted({fact.measure for fact in facts})
    ]
    if "_grouped_by" in sales.columns:
        return sales.groupBy(*keys, "_grouped_by").agg(*measures)
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    grouped = sales.groupingSets([[*within, key] for key in keys], *within, *keys)
    return grouped.agg(grouped_by.alias("_grouped_by"), *measures)


def _format_winner(key: str, key_value: Column) -> Column:
    if key == "order_hour":
        return format_template("{}:00", lpad(key_value.cast("string"), 2, "0"))
    return month_name(key_value) if key == "order_month" else key_value


def _compute_facts(orders: DataFrame, fact_names: Sequence[str]) -> DataFrame:
    """Return one row with a ``fact, winner, value`` struct column for each requested fact."""
    facts = {name: FACTS[name] for name in fact_names}
    return _totals_per_key(orders, list(facts.values())).agg(
        *[
            struct(
                lit(name).alias("fact"),
                _format_winner(fact.key, fact.winner()).alias("winner"),
                fact.value().alias("value"),
            ).alias(name)
            for name, fact in facts.items()
        ]
    )


def insight_facts(
    orders: DataFrame, fact_names: Sequence[str] = tuple(FACTS)
) -> DataFrame:
    """Return one ``fact, winner, value`` row per requested fact, with nulls if no key qualifies."""
    return _compute_facts(orders, fact_names).select(inline(array(*fact_names)))


def insight_lists(orders: DataFrame) -> DataFrame:
    """Return one row with ``insights`` and ``recommendations`` arrays of five sentences each."""
    template_values = {name: col(name)["winner"] for name in FACTS}
    template_values["top_region_percent"] = format_string(
        "%.0f", col("top_region_share")["value"]
    )
    template_values["most_discounted_products"] = plural(
        template_values["most_discounted_product"]
    )

    def render_sentence(kind: str, template: str, *fields: str) -> Column:
        text = format_template(template, *[template_values[field] for field in fields])
        return (
            coalesce(text, lit(NO_FRAUD_SENTENCES[kind]))
            if "fraud_hotspot" in fields
            else text
        )

    return _compute_facts(orders, tuple(FACTS)).select(
        *[
            array(*[render_sentence(kind, *spec) for spec in template_specs]).alias(
                f"{kind}s"
            )
            for kind, template_specs in SENTENCE_TEMPLATES.items()
        ]
    )


def insights(orders: DataFrame) -> DataFrame:
    """Return the insights and recommendations as ten ``kind, position, message`` rows."""
    message_arrays = [col(f"{kind}s").alias(kind) for kind in SENTENCE_TEMPLATES]
    return (
        insight_lists(orders)
        .unpivot([], message_arrays, "kind", "messages")
        .select("kind", posexplode("messages").alias("position", "message"))
        .withColumn("position", col("position") + 1)
    )


def regional_insights(orders: DataFrame) -> DataFrame:
    """Return each region's top and bottom product, peak hour and month, fraud count and revenue percentage."""
    fact_names = ("top_product", "weakest_product", "peak_hour", "best_month")
    facts = [FACTS[name] for name in fact_names] + [Fact("order_month", "fraud_count")]
    # Sum only the month groups to avoid double counting: each order is in exactly one, including the null month.
    is_month_group = col("_grouped_by") == "order_month"
    regions = checkpoint(
        _totals_per_key(orders, facts, within=["region"])
        .groupBy("region")
        .agg(
            *[FACTS[name].winner().alias(name) for name in fact_names],
            zeroifnull(F.sum(when(is_month_group, col("fraud_count")))).alias(
                "fraud_count"
            ),
            sum_money(when(is_month_group, col("revenue"))).alias("revenue"),
        )
    ).frame
    revenue_share = (
        ratio_if_positive("revenue", regions.agg(sum_money("revenue")).scalar()) * 100
    )
    return regions.where(isnotnull("region")).select(
        "region",
        *fact_names,
        "fraud_count",
        zeroifnull(revenue_share).alias("revenue_share"),
    )
