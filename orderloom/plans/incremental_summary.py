"""An incrementally maintained product summary that always matches a full recompute.

A new batch can change every median and the fraud threshold, but not the revenue of a complete row
(one with no missing values), so complete rows are added to running totals once. Only incomplete rows
are repriced and only high-revenue rows are rechecked for fraud; both are also stored as separate
extracts. The full history is scanned only for deduplication and exact medians.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, greatest, lit, log, struct
from pyspark.sql.types import StructType

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.operators import rollup, rows
from orderloom.operators.fills import InitialAggregates, fill_missing_values
from orderloom.operators.merging import find_new_rows
from orderloom.operators.outliers import RevenueMoments, exceeds_threshold
from orderloom.operators.summaries import product_summary
from orderloom.scaling.repeats import distinct_rows
from orderloom.scaling.staging import released_afterwards
from orderloom.schema import ORDER_COLUMNS, RAW_ORDER_SCHEMA, require_columns
from orderloom.sources import files
from orderloom.sources.commits import Commit, CommitLog
from orderloom.sources.report_store import SECTION_SCHEMAS

_PARSED_COLUMNS = ("order_id", "product", "qty", "unit_price", "discount")
_ROW_SCHEMA = (
    f"raw struct<{RAW_ORDER_SCHEMA}>, "
    "order_id string, product string, qty double, unit_price double, discount double, revenue double"
)
_ROWS_TABLE = "rows"
_MISSING_VALUES_TABLE = "gaps"
# Complete rows are partitioned into revenue bands; band n has an upper bound of _BAND_BASE ** n.
_BAND_BASE = 4.0


class IncrementalSummary:
    """Maintains the summary, writing each batch's new rows, summary and completion marker as one commit."""

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._log = CommitLog(spark, path)
        self._rules = rules

    def finished_batches(self) -> list[str]:
        """Return the names of the batches included in the summary, in commit order."""
        return [commit.name for commit in self._log.commits()]

    def add_batch(self, name: str, raw: DataFrame) -> None:
        """Ingest a batch of raw orders and refresh the summary, unless the batch is already committed."""
        prior_commits = self._log.commits()
        if name in self.finished_batches():
            return
        draft = self._log.draft(name)
        with released_afterwards(raw.sparkSession):
            self._save_new_rows(raw, prior_commits, draft)
            moments = self._add_complete_rows(prior_commits, draft)
            draft.write("summary", self._summarize([*prior_commits, draft], moments))
        self._log.publish(draft)

    def summary(self) -> DataFrame:
        """Return the product summary as of the latest committed batch."""
        schema = SECTION_SCHEMAS["product_summary"]
        return self._log.read("summary", schema, self._log.commits()[-1:])

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        legacy_commits = [commit for commit in commits if self._is_split(commit)]
        stored_rows = self._log.read(_ROWS_TABLE, _ROW_SCHEMA, commits)
        return stored_rows.union(
            self._set_apart(
                legacy_commits,
                lambda part: part == _MISSING_VALUES_TABLE or part.isdecimal(),
            )
        )

    def _set_apart(
        self, commits: Sequence[Commit], part_filter: Callable[[str], bool]
    ) -> DataFrame:
        """Read the matching extracts: incomplete rows, or product and revenue for selected bands."""
        extract_commits = [
            commit if self._is_split(commit) else _extracts_commit(commit)
            for commit in commits
        ]
        return self._log.read_parts(part_filter, _ROW_SCHEMA, extract_commits)

    def _is_split(self, commit: Commit) -> bool:
        """Return whether the commit uses the legacy layout, where ``gaps`` and the bands store full rows."""
        return not files.exists(self._log.spark, commit.part(_ROWS_TABLE))

    def _save_new_rows(
        self, raw: DataFrame, prior_commits: Sequence[Commit], draft: Commit
    ) -> None:
        new_rows = distinct_rows(
            require_columns(raw).to(StructType.fromDDL(RAW_ORDER_SCHEMA))
        )
        if prior_commits:
            new_rows = find_new_rows(
                new_rows, self._rows(prior_commits).select("raw.*")
            )
        with_raw = new_rows.withColumn("raw", struct(*ORDER_COLUMNS))
        valid = rows.with_revenue(
            rows.standardize_valid(
                with_raw, self._rules, rows.build_spelling_lookup(raw)
            )
        )
        draft.write(_ROWS_TABLE, valid.select("raw", *_PARSED_COLUMNS, "revenue"))
        # A partitioned write sorts the rows, so bands store only the two columns needed to flag fraud.
        saved = self._rows([draft])
        band = ceil(log(_BAND_BASE, greatest("revenue", lit(1.0)))).alias("part")
        _extracts_commit(draft).write_split(
            saved.where("revenue IS NOT NULL").select("product", "revenue", band)
        )
        _extracts_commit(draft).write(
            _MISSING_VALUES_TABLE,
            saved.where("revenue IS NULL").select(*_PARSED_COLUMNS),
        )

    def _add_complete_rows(
        self, prior_commits: Sequence[Commit], draft: Commit
    ) -> RevenueMoments:
        """Save cumulative product totals and revenue moments for complete rows, and return the moments."""
        spark = self._log.spark
        complete_rows = self._rows([draft]).where("revenue IS NOT NULL")
        totals = _product_totals(complete_rows.withColumn("is_fraud", lit(False)))
        moments = RevenueMoments.of(complete_rows)
        if prior_commits:
            totals = _product_totals(
                totals.unionByName(spark.read.parquet(prior_commits[-1].part("totals")))
            )
            moments += RevenueMoments(
                **files.read_record(spark, f"{prior_commits[-1].folder}/moments.json")
            )
        draft.write("totals", totals)
        files.write_record(spark, f"{draft.folder}/moments.json", asdict(moments))
        return moments

    def _summarize(
        self, commits: Sequence[Commit], complete_moments: RevenueMoments
    ) -> DataFrame:
        fill_values = InitialAggregates(self._rows(commits)).fills()
        incomplete_rows = self._set_apart(
            commits, lambda part: part == _MISSING_VALUES_TABLE
        )
        imputed = rows.with_revenue(
            fill_missing_values(
                incomplete_rows, fill_values, self._rules.fallback_discount
            )
        )
        threshold = (complete_moments + RevenueMoments.of(imputed)).threshold(
            self._rules.fraud_multiplier
        )

        min_band = math.log(max(1, threshold), _BAND_BASE) - 1e-9
        high_revenue_rows = self._set_apart(
            commits, lambda part: part.isdecimal() and int(part) >= min_band
        )
        is_fraud = exceeds_threshold(lit(threshold))
        flagged = high_revenue_rows.where(is_fraud).select(
            "product", lit(1).alias("_flagged")
        )
        totals = self._log.spark.read.parquet(commits[-1].part("totals"))
        totals = totals.unionByName(
            _product_totals(imputed.withColumn("is_fraud", is_fraud))
        )
        return product_summary(totals.unionByName(flagged, allowMissingColumns=True))


def _extracts_commit(commit: Commit) -> Commit:
    return replace(commit, folder=f"{commit.folder}/extracts")


def _product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product").agg(*rollup.totals(sales))
