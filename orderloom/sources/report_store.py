"""Storage for the dashboard report: ten JSON Lines sections published atomically.

A report also includes the run's fraud detection metrics and, optionally, numbered orders for pagination.
"""

from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    json_object_keys,
    lit,
    regexp_count,
    when,
    zeroifnull,
)

from orderloom.scaling.limits import task_rows
from orderloom.sources import files
from orderloom.sources.commits import CommitLog

SECTION_SCHEMAS = {
    "meta": (
        "kind string, position bigint, name string, "
        "total_orders bigint, total_revenue double, total_fraud bigint"
    ),
    "product_summary": (
        "product string, total_revenue double, total_qty double, avg_unit_price double, "
        "fraud_count bigint, order_count bigint"
    ),
    "region_summary": "region string, total_revenue double, order_count bigint, fraud_count bigint",
    "monthly_revenue": "order_month int, product string, revenue double",
    "daily_revenue": "order_day int, product string, revenue double",
    "heatmap": "product string, hour_bin string, revenue double",
    "fraud_orders": (
        "order_id string, product string, region string, revenue double, order_date string"
    ),
    "inventory_priority": "rank int, product string, restock_score double",
    "ai_insights": "insights array<string>, recommendations array<string>",
    "orders": (
        "order_id string, product string, category string, region string, qty double, "
        "unit_price double, discount double, revenue double, is_fraud boolean, "
        "order_month int, order_hour int"
    ),
}
PAGES = "pages"
_PAGE_FILES = "page_files"
_POSITIONS_PER_FOLDER = 2**24
# Matches the end of a field name followed by null. Quotes in string values are escaped, so they cannot match.
_NULL_FIELD_PATTERN = r'\w":null'


@dataclass(frozen=True)
class RunMetrics:
    """A run's order and fraud counts, and the revenue statistics used to flag fraud (None if undefined)."""

    order_rows: int
    fraud_count: int
    mean_revenue: float | None
    std_revenue: float | None
    threshold: float | None


class ReportNotFoundError(FileNotFoundError):
    """No complete report has been published at the given location."""


class UnknownSectionError(KeyError):
    """The report has no section with the given name."""


def _section_path(folder: str, name: str) -> str:
    if name not in SECTION_SCHEMAS:
        raise UnknownSectionError(
            f"no section {name!r}; there are: {', '.join(SECTION_SCHEMAS)}"
        )
    return f"{folder}/{name}"


class ReportDraft:
    """An in-progress report that is not yet visible to readers.

    ``content_key`` identifies the input orders. Reopening a draft with the same key resumes it, while
    a different key starts a new one, so output from two runs is never mixed.

    JSON repeats field names in every record, so files are gzipped when ``order_rows`` exceeds the
    per-task row limit. Gzip files are not splittable, so each file is capped at that limit.
    """

    def __init__(
        self, spark: SparkSession, location: str, content_key: str, order_rows: int = 0
    ):
        self._spark = spark
        gzip_options = {"compression": "gzip", "maxRecordsPerFile": task_rows(spark)}
        self._is_large = order_rows > task_rows(spark)
        self._file_options = gzip_options if self._is_large else {}
        self._log = CommitLog(spark, location)
        self._version = self._log.draft(content_key)

    def missing_sections(self) -> list[str]:
        """List the sections that have not been fully written."""
        finished = self.finished()
        return [name for name in SECTION_SCHEMAS if name not in finished]

    def finished(self) -> list[str]:
        """List the fully written sections, including ``PAGES`` if it is complete."""
        return files.list_names(self._spark, f"{self._version.folder}/_finished")

    def write(self, name: str, records: DataFrame) -> None:
        """Write one section as UTF-8 JSON Lines, including null fields."""
        path = _section_path(self._version.folder, name)
        records.write.mode("overwrite").options(**self._file_options).json(
            path, ignoreNullFields=False
        )
        files.create_marker(self._spark, f"{self._version.folder}/_finished/{name}")

    def write_pages(self, numbered_orders: DataFrame) -> None:
        """Write the exported orders with their ``position``, partitioned by position range.

        A partitioned write re-sorts the rows, so large reports instead keep their existing sorted runs
        and store an index of each file's position range.
        """
        path = f"{self._version.folder}/{PAGES}"
        if self._is_large:
            numbered_orders.write.mode("overwrite").options(
                **self._file_options
            ).parquet(path, compression="zstd")
            file_positions = self._spark.read.parquet(path).select(
                "_metadata.file_name", "position"
            )
            bounds = F.min("position").alias("first"), F.max("position").alias("last")
            index = file_positions.groupBy("file_name").agg(*bounds)
            index.write.mode("overwrite").parquet(
                f"{self._version.folder}/{_PAGE_FILES}"
            )
        else:
            partition = call_function(
                "div", col("position") - 1, lit(_POSITIONS_PER_FOLDER)
            )
            sorted_orders = numbered_orders.withColumn(
                "folder", partition
            ).sortWithinPartitions("folder", "position")
            sorted_orders.write.mode("overwrite").partitionBy("folder").parquet(path)
        files.create_marker(self._spark, f"{self._version.folder}/_finished/{PAGES}")

    def write_figures(self, metrics: RunMetrics) -> None:
        """Write the run metrics."""
        files.write_record(
            self._spark, f"{self._version.folder}/figures.json", asdict(metrics)
        )

    def publish(self) -> None:
        """Make this report the current version for readers. All sections must be complete."""
        missing = self.missing_sections()
        if missing:
            raise ValueError(f"cannot publish a report without: {', '.join(missing)}")
        self._log.publish(self._version)


class Report:
    """A snapshot of the latest published report at a location, unaffected by later versions."""

    def __init__(self, spark: SparkSession, location: str):
        commit_log = CommitLog(spark, location)
        if not commit_log.count():
            raise ReportNotFoundError(f"no report has been published at {location}")
        self._spark = spark
        self.folder = commit_log.latest().folder

    @cached_property
    def figures(self) -> RunMetrics:
        """The metrics of the run that wrote this report."""
        return RunMetrics(
            **files.read_record(self._spark, f"{self.folder}/figures.json")
        )

    def numbered_orders(self, first: int, last: int) -> DataFrame:
        """Read the pagination table's partitions or files that overlap positions ``first`` to ``last``."""
        if not files.exists(self._spark, f"{self.folder}/_finished/{PAGES}"):
            raise ReportNotFoundError(
                f"the report in {self.folder} was published without pages"
            )
        last = min(last, self.figures.order_rows)
        partitions = range(
            (first - 1) // _POSITIONS_PER_FOLDER,
            (last - 1) // _POSITIONS_PER_FOLDER + 1,
        )
        reader = self._spark.read.schema(
            f"position bigint, {SECTION_SCHEMAS['orders']}"
        )
        if files.exists(self._spark, f"{self.folder}/{_PAGE_FILES}"):
            index = self._spark.read.parquet(f"{self.folder}/{_PAGE_FILES}")
            matching_files = index.where(
                (col("last") >= first) & (col("first") <= last)
            ).collect()
            return reader.parquet(
                *[f"{self.folder}/{PAGES}/{row.file_name}" for row in matching_files]
            )
        return reader.parquet(
            *[f"{self.folder}/{PAGES}/folder={partition}" for partition in partitions]
        )

    def section(self, name: str) -> DataFrame:
        """Read one section with its declared schema, even if it is empty."""
        path = _section_path(self.folder, name)
        return self._spark.read.schema(SECTION_SCHEMAS[name]).json(
            path, mode="FAILFAST"
        )

    def create_views(self, prefix: str = "report_") -> None:
        """Register each section as a Spark SQL temporary view, such as ``report_orders``."""
        for name in SECTION_SCHEMAS:
            self.section(name).createOrReplaceTempView(prefix + name)

    def describe(self) -> DataFrame:
        """Profile each section's raw JSON, returning its record count, field names and null count."""
        section_lines = [
            self._spark.read.text(_section_path(self.folder, name)).withColumn(
                "section", lit(name)
            )
            for name in SECTION_SCHEMAS
        ]
        records = reduce(DataFrame.union, section_lines)
        line = col("value")
        null_count = when(
            line.contains(":null"), regexp_count(line, lit(_NULL_FIELD_PATTERN))
        )
        counts_by_schema = records.groupBy(
            "section", json_object_keys(line).alias("names")
        ).agg(count("*").alias("records"), F.sum(null_count).alias("nulls"))
        all_sections = self._spark.range(1, numPartitions=1).select(
            explode(lit(list(SECTION_SCHEMAS))).alias("section")
        )
        field_names = array_sort(array_distinct(flatten(collect_list("names"))))
        return (
            counts_by_schema.unionByName(all_sections, allowMissingColumns=True)
            .groupBy("section")
            .agg(
                zeroifnull(F.sum("records")).alias("record_count"),
                array_join(field_names, ",").alias("fields"),
                zeroifnull(F.sum("nulls")).alias("null_values"),
            )
        )
