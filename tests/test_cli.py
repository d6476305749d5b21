"""The command line runs the scheduled jobs on the active session."""

import json
import os

from vitrine.__main__ import main
from vitrine.session import new_run_folder


def test_backfill_and_daily_from_the_command_line(spark, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = new_run_folder(spark, "test-cli")
    assert main(["backfill", "--root", root, "--start", "2024-12-01", "--end", "2024-12-02", "--out", f"{out}/backfill"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["command"] == "backfill" and summary["rows"]["TopProducts"] > 0
    assert sorted(os.listdir(f"{out}/backfill/top_products"))[:2] == ["run_date=2024-12-01", "run_date=2024-12-02"]

    from vitrine.plans.common import tables
    from vitrine.sources.store import RankingStore

    t = tables(spark, root)
    RankingStore.create(spark, f"{out}/store", t.stored_top_products, t.stored_top_ctr)
    assert main(["daily", "--root", root, "--store", f"{out}/store", "--no-filtered-snapshot"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["command"] == "daily" and set(summary["rows"]) <= {"TopProducts", "TopCTR"}
    assert os.path.isdir(f"{out}/store/snapshots/top_products/run_date=2024-12-21")
