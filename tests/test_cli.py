from starload.cli import main
from starload.plans.deliveries import LANDED_USAGE
from starload.plans.flattening import FLAT_USAGE
from starload.plans.model import DIM_OPERADOR, FACT_ENVIO_TAP, FACT_ROAMING
from starload.streaming.monitors import read_current_balances
from tests.support import assert_same_table, run_crosscheck, sorted_rows, write_sources


def test_maintenance_commands_run_in_sequence(spark, warehouse, tmp_path):
    root = warehouse.root.path
    report_path = str(tmp_path / "report")
    events = [
        ("A", 1, day, "2", "3", day)
        for day in ("2019-05-01", "2024-01-25", "2024-01-12")
    ]
    status_by_day = {"2024-01-10": "on", "2024-01-20": "off"}
    initial_folder = write_sources(
        tmp_path / "1", operadores=[("A", "A", "on")], byte_camel_sv=events[:2]
    )
    updated_folder = write_sources(
        tmp_path / "2",
        operadores_cortes=[
            ("A", "A", status, None, day) for day, status in status_by_day.items()
        ],
        byte_camel_sv=events,
        byte_envio_tap_log=[("A", "2024-01-15", None, "pen", 1, "1", 1, "2024-01-15")],
    )
    for command in (
        ["full-load", initial_folder, root, "--calendar", "2019-01-01", "2024-12-31"],
        ["merge-files", updated_folder, root, "1"],
        ["splice", updated_folder, root, "2024-01-20", "--others-applied"],
        ["rekey", root, "dim_operador"],
        ["reload", updated_folder, root],
        ["flatten", root, "202401"],
        ["archive", root, "202001"],
        ["publish", root, "--namespace", "by_command"],
        ["land", updated_folder, root],
        ["roll-back", root, "2024-01-01"],
        ["reconcile", updated_folder, root, "--output", report_path],
    ):
        assert main(command) == 0, command
    facts_df = spark.table("by_command.fact_roaming")
    assert sorted_rows(facts_df, "sk_fecha", "sk_operador") == [
        (20240112, 1),
        (20240125, 2),
    ]
    tables = DIM_OPERADOR, FACT_ENVIO_TAP, FLAT_USAGE, LANDED_USAGE
    assert [warehouse.reopen().contents(table).rows for table in tables] == [3, 1, 2, 3]
    assert spark.read.parquet(report_path).isEmpty()


def test_stream_command_processes_available_data(
    spark, odd_folder, warehouse, tmp_path
):
    for table in (
        "byte_gprs_sv",
        "byte_portal_sv",
        "byte_camel_sv",
        "byte_envio_tap_log",
    ):
        df = spark.read.parquet(f"{odd_folder}/{table}.parquet")
        df.write.parquet(f"{tmp_path}/landing/{table}.parquet")
    assert (
        main(["stream", "unbilled_balance", f"{tmp_path}/landing", warehouse.root.path])
        == 0
    )
    expected = run_crosscheck(odd_folder, "stream_unbilled_balance")
    assert_same_table(read_current_balances(warehouse.reopen()), expected)


def test_failed_commands_return_exit_code_one(spark, odd_folder, warehouse):
    root = warehouse.root.path
    assert main(["full-load", odd_folder, root, "--strict"]) == 1
    assert main(["full-load", f"{odd_folder}/nowhere", root]) == 1
    assert main(["refresh", odd_folder, root]) == 1
    assert main(["migrate", root]) == 1
    assert main(["status", root]) == 1
