"""The command line runs jobs end to end against the session's folders."""

from __future__ import annotations

from rowcheck import rows_of

from fleetlake import cli
from fleetlake.plans import marts
from fleetlake.schemas import FEEDS
from fleetlake.session import new_work_dir


def test_run_writes_report(spark, small_dir):
    out = new_work_dir(spark, "cli-run")
    assert cli.main(["run", "fact_trip", "--data", small_dir, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(marts.fact_trip(spark, small_dir))


def test_ingest_then_refresh(spark, small_dir):
    root = new_work_dir(spark, "cli-flow")
    assert cli.main(["ingest", "--files", small_dir, "--glob", "feed_messages.parquet", "--landing", f"{root}/landing", "--once"]) == 0
    assert cli.main(["refresh", "--landing", f"{root}/landing", "--warehouse", f"{root}/wh", "--database", "cli_flow"]) == 0
    assert spark.table("cli_flow.fact_trip").count() > 0
    for feed in FEEDS:
        assert spark.table(f"cli_flow.{feed}").count() > 0
