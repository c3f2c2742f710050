"""End-to-end CLI tests using the smallest sample dataset."""

import shutil

import pytest

from karvan.cli import main
from tests.comparing import read_csv, read_json


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    """Provide a CLI runner that expands DATA, WAREHOUSE, OUTPUT and DATE to options and returns the captured output."""
    options = {
        "DATA": f"--data={tiny_dir}",
        "WAREHOUSE": f"--warehouse={tmp_path}/warehouse",
        "OUTPUT": f"--output={tmp_path}/plan",
        "DATE": "--date=2025-06-05",
    }

    def run_command(command, exit_code=0):
        assert main([options.get(arg, arg) for arg in command.split()]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_daily_workflow_end_to_end(run, tmp_path):
    assert run("refresh DATA WAREHOUSE DATE").count("SUCCESS") == 5
    run(
        "plan DATA WAREHOUSE DATE OUTPUT --method annealed --tune max_iter=50 --set rules_off=[delivery_smoothing]"
    )
    assert read_json(tmp_path / "plan/summary_json")[0]["method"] == "annealed"
    assert "sales_mtd" not in read_csv(tmp_path / "plan/shipments_csv")[0]
    explanation = run("explain DATA OUTPUT 1000 --distributor 1")
    assert "demand_coverage" in explanation and "factory_supply" in explanation
    assert "delivery_low" not in explanation
    assert "proportional_objective" in run(
        "compare WAREHOUSE DATE OUTPUT --presets default --methods proportional"
    )
    assert "published for 2025-06-05" in run(
        "plan DATA WAREHOUSE OUTPUT --date=2025-06-06", exit_code=1
    )

    (tmp_path / "rules.yaml").write_text("truck: {kind: cap, limit: 50}")
    run("load factory_inventory DATA WAREHOUSE DATE --mode changes")
    run(
        f"plan DATA WAREHOUSE DATE --output={tmp_path}/ruled --rules={tmp_path}/rules.yaml"
    )
    assert (
        max(
            float(row["quantity"]) for row in read_csv(tmp_path / "ruled/shipments_csv")
        )
        == 50
    )
    assert "truck" in run(
        f"explain DATA --output={tmp_path}/ruled 1000 --distributor 1"
    )
    assert "picked_lots" in run(f"pick DATA WAREHOUSE DATE --output={tmp_path}/ruled")
    assert "of its own" in run("adopt DATA WAREHOUSE batch_events", exit_code=1)


def test_stepwise_load_and_purge(run):
    assert "batch 1" in run(
        "load factory_inventory DATA WAREHOUSE DATE --step land --mode single_date"
    )
    assert "RUNNING" in run("ledger WAREHOUSE")
    run(
        "load factory_inventory DATA WAREHOUSE DATE --step stage-from-landing --batch-id 1"
    )
    assert "stg_factory_inventory" in run("purge WAREHOUSE factory_inventory 1")
    run("load factory_inventory DATA WAREHOUSE DATE --step publish --batch-id 1")
    assert "FAILED" in run("ledger WAREHOUSE --fail 1")
    assert "snp_factory_inventory" in run("purge WAREHOUSE factory_inventory 1 --apply")
    error_output = run(
        "load factory_inventory DATA WAREHOUSE DATE --step publish --batch-id 1",
        exit_code=1,
    )
    assert "nothing_staged" in error_output


def test_stream_processes_each_file_once(run, tiny_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copyfile(f"{tiny_dir}/inventory_fact.parquet", inbox / "first.parquet")
    for _ in range(2):
        run(f"stream factory_staging WAREHOUSE --inbox {inbox}")
    assert run("ledger WAREHOUSE").count("SUCCESS") == 1


def test_adopt_imports_ledger_batches(run):
    assert "SUCCESS" not in run("ledger WAREHOUSE")
    run("adopt DATA WAREHOUSE batch_events extract_manifests")
    assert "SUCCESS" in run("ledger WAREHOUSE")


def test_copy(run):
    assert "dim_date: 1096 rows" in run("copy DATA WAREHOUSE dim_* --list")
    assert run("copy DATA WAREHOUSE dim_*").count("copied") == 3
    assert "skipped" in run("copy DATA WAREHOUSE dim_date")


def test_query(run):
    assert "from 2025-06-02" in run(
        "query profile_source DATA --set day=2025-06-03 --set look_back_days=1"
    )
    assert "colour" in run("query profile_source DATA --set colour=red", exit_code=1)
