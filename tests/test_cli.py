"""CLI tests, run in-process with the shared test SparkSession."""

import csv
import io

import pytest

from orderloom import write_report
from orderloom.cli import main
from orderloom.queries.catalog import QUERIES
from orderloom.schema import ORDER_COLUMNS
from tests.support import assert_same_table, expected_table, values

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic orders, one of which has a zero price.
CSV_TEXT = f"""{",".join(ORDER_COLUMNS)}
o1,LAPTOP,Electronics,2,₹500,10,North,2023-01-01 09:00:00
o2,Phone,Electronics,1,0,,UNKNOWN,2023-01-02 18:00:00
"""


@pytest.fixture
def run(capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    return path


def test_builds_and_serves_report_from_csv(run, csv_file, tmp_path):
    output_dir = tmp_path / "out"
    assert "no report" in run("section", output_dir / "report", "meta", status=1)
    assert "price_positive" in run(
        "report", csv_file, output_dir, "--format=csv", "--strict", status=1
    )
    assert "900.0" in run("report", csv_file, output_dir, "--format=csv")
    assert "Laptop generated the highest revenue." in run(
        "section", output_dir / "report", "ai_insights"
    )
    second_page = run("page", output_dir / "report", "--limit=1", "--offset=1")
    assert "o2" in second_page and "o1" not in second_page


def test_prints_untruncated_page_and_explains_fraud_flags(
    spark, run, odd_shop, tmp_path
):
    write_report(
        spark.read.parquet(f"{odd_shop}/raw_orders.parquet"), str(tmp_path), pages=True
    )
    page = run("page", tmp_path, "--limit=100", "--offset=5")
    assert (
        all(f"\n|{position} " in page for position in range(6, 106))
        and "only showing" not in page
    )
    assert "deviations" in run("explain", tmp_path)


def test_trains_and_scores_with_saved_model(run, odd_shop, tmp_path):
    model_dir = tmp_path / "model"
    feed_path = f"{odd_shop}/order_feed.parquet"
    assert "nothing has been published" in run(
        "score", model_dir, feed_path, tmp_path, status=1
    )
    run(
        "train",
        f"{odd_shop}/raw_orders.parquet",
        f"{odd_shop}/fraud_reviews.parquet",
        model_dir,
    )
    assert "is_fraud|score" in run("score", model_dir, feed_path, tmp_path)


def test_consolidates_sources(spark, run, csv_file, odd_shop, tmp_path):
    json_source = f"{odd_shop}/order_json_lines.parquet"
    sources = [
        f"{odd_shop}/numeric_orders.parquet",
        "--csv",
        csv_file,
        "--json",
        json_source,
    ]
    run("consolidate", tmp_path / "out", *sources)
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert (json_source, "malformed") in values(quarantine, "source", "reason")
    part_files = sorted((tmp_path / "out" / "product_summary_csv").glob("*.csv"))
    contents = [part_file.read_bytes().decode() for part_file in part_files]
    products = [
        row["product"] for text in contents for row in csv.DictReader(io.StringIO(text))
    ]
    assert products == sorted(products) and "Laptop" in products


def test_load_and_merge_commands(run, csv_file, odd_shop, tmp_path):
    history_path = f"{odd_shop}/raw_orders.parquet"
    feed_path = f"{odd_shop}/order_feed.parquet"
    assert "orders.csv" in run("load-csv", csv_file, tmp_path / "csv")
    assert "malformed" in run(
        "load-json", f"{odd_shop}/order_json_lines.parquet", tmp_path / "json"
    )
    assert "published_rows" in run("gate", feed_path, tmp_path / "gate")
    assert "Hot Hdmi Cable" in run(
        "summarize", history_path, tmp_path / "summary", "first"
    )
    assert "Hot Hdmi Cable" in run(
        "stream", "restock", feed_path, tmp_path / "stream", "--history", history_path
    )
    for command in ("append", "upsert"):
        run(command, feed_path, tmp_path / command, "--history", history_path)
        assert any((tmp_path / command).rglob("*.parquet"))


def test_lists_queries_and_saves_query_result(spark, run, odd_shop, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    run("--save", tmp_path / "files", "query", "validate_schema", odd_shop)
    saved = spark.read.parquet(str(tmp_path / "files")).toArrow()
    assert_same_table(saved, expected_table("validate_schema", odd_shop))


@pytest.mark.parametrize(
    "arguments", [["page", "x", "--limit=-1"], ["stream", "alerts", "x", "y"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
