"""Save the tables that back the dashboard and the sales map."""

from pyspark.sql import DataFrame

from orderloom.operators import charts, geo
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.rollup import Rollup
from orderloom.scaling.parallel import run_concurrently
from orderloom.sources.outputs import save_table


def save_charts(
    run: Cleaning, output_dir: str, rollup: Rollup | None = None
) -> dict[str, DataFrame]:
    """Save the three panel tables and the box plot overlay. Return them by name, read back from storage."""
    priced = run.priced
    by_month, by_hour = (
        rollup.by(grain) if rollup else priced
        for grain in ("order_month", "order_hour")
    )

    def save(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: save_table(df, output_dir, name)}

    def save_box_plot() -> dict[str, DataFrame]:
        saved = save(
            "region_box_stats",
            charts.region_box_stats(priced, row_bound=run.counts["final_rows"]),
        )
        return saved | save(
            "region_outliers",
            charts.region_outliers(run.orders, saved["region_box_stats"]),
        )

    stacked_chart, box_plot, heatmap = run_concurrently(
        priced.sparkSession,
        [
            lambda: save("monthly_stack", charts.monthly_stack(by_month)),
            save_box_plot,
            lambda: save("heatmap_hot_cells", charts.heatmap_hot_cells(by_hour)),
        ],
    )
    return stacked_chart | box_plot | heatmap


def save_map(
    orders: DataFrame, coords: DataFrame, output_dir: str, rollup: Rollup | None = None
) -> dict[str, DataFrame]:
    """Save the point and marker layers. Return them by name, read back from storage."""
    points, markers = run_concurrently(
        orders.sparkSession,
        [
            lambda: save_table(
                geo.order_points(orders, coords), output_dir, "order_points"
            ),
            lambda: geo.region_markers(
                rollup.by("region") if rollup else orders, coords
            ),
        ],
    )
    point_counts = (
        points.groupBy("region").count().withColumnRenamed("count", "point_count")
    )
    marker_layer = markers.join(point_counts, "region").select(
        *("region", "total_revenue", "fraud_count", "point_count", "top_product"),
        *("lat", "lon", "radius", "color", "label"),
    )
    return {
        "regional_map": save_table(marker_layer, output_dir, "regional_map"),
        "order_points": points,
    }
