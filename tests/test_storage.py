from pathlib import Path
from types import SimpleNamespace

import pytest

from partsflow import Sources, Warehouse
from partsflow.operators.quality import check_data_contract
from partsflow.sources import filesystem, scratch
from partsflow.sources.incremental import KeyedTable, PartitionedTable
from partsflow.sources.schemas import SchemaError
from tests.comparison import assert_same_rows
from tests.tables import create_df, utc
from tests.worked_example import TABLES

SCHEMA = "name string, value int"


@pytest.fixture
def placed(spark, warehouse, tmp_path) -> Warehouse:
    """Return a warehouse stored under tmp_path so tests can access its files."""
    return Warehouse(
        spark, warehouse.catalog, warehouse.schema, str(tmp_path / "it's here")
    )


def simulate_interrupted_write(spark, path: str) -> None:
    """Write data files without a _SUCCESS marker, as if the write was interrupted just before completion."""
    writer = create_df(spark, SCHEMA, [("partial", 0)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )


@pytest.mark.parametrize(
    "name", ["", "1st", "a-b", "a.b", "a b", "ä", "a\n", "x`; DROP TABLE y"]
)
def test_warehouse_rejects_invalid_identifiers(spark, name):
    for catalog, schema in ((name, "fine"), ("fine", name)):
        with pytest.raises(ValueError, match="ASCII letters"):
            Warehouse(spark, catalog, schema)


def get_table_types(warehouse: Warehouse) -> dict[str, str]:
    return {
        table.name: table.tableType
        for table in warehouse.spark.catalog.listTables(warehouse.schema)
    }


def test_overwrite_quarantines_files_from_interrupted_write(spark, placed, tmp_path):
    simulate_interrupted_write(spark, placed.folder("things"))
    assert not placed.exists("things")
    for value in (1, 2):
        assert_same_rows(
            placed.overwrite("things", create_df(spark, SCHEMA, [("a", value)])),
            [("a", value)],
        )
        assert get_table_types(placed) == {"things": "MANAGED"}
    assert list(tmp_path.glob("*/things__leftover_*/*.parquet"))


def test_failed_overwrite_preserves_existing_rows(spark, placed):
    placed.overwrite("things", create_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('stop'), 'b') AS name", "2 AS value"
    )
    with pytest.raises(Exception, match="stop"):
        placed.overwrite("things", failing_df)
    assert_same_rows(spark.table(f"{placed}.things"), [("a", 1)])
    assert get_table_types(placed) == {"things": "MANAGED"}


@pytest.mark.parametrize("renames, readable", [(1, "old"), (2, "new")])
def test_new_session_recovers_from_interrupted_table_swap(
    spark, placed, tmp_path, monkeypatch, renames, readable
):
    placed.overwrite("things", create_df(spark, SCHEMA, [("old", 1)]))
    original_rename = Warehouse._rename
    completed_renames = []

    def rename_and_interrupt(*args):
        completed_renames.append(original_rename(*args))
        if len(completed_renames) == renames:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_rename", rename_and_interrupt)
        placed.overwrite("things", create_df(spark, SCHEMA, [("new", 1)]))
    new_warehouse = Warehouse(
        spark, placed.catalog, f"{placed.schema}_later", str(tmp_path / "it's here")
    )
    assert_same_rows(new_warehouse.read("things"), [(readable, 1)])
    assert_same_rows(
        new_warehouse.overwrite(
            "things", new_warehouse.read("things").selectExpr("name", "2 AS value")
        ),
        [(readable, 2)],
    )
    assert get_table_types(new_warehouse) == {"things": "MANAGED"}


def test_tables_missing_from_catalog_are_recovered_from_storage(
    spark, placed, tmp_path
):
    df = create_df(spark, SCHEMA, [("a", 1)])
    placed.overwrite("whole", df)
    table = KeyedTable(placed, "keyed", df.schema, ["name"])
    table.seed(df)
    table.apply(1, create_df(spark, SCHEMA, [("b", 2)]))

    new_warehouse = Warehouse(
        spark, placed.catalog, f"{placed.schema}_later", str(tmp_path / "it's here")
    )
    assert_same_rows(new_warehouse.read("whole"), [("a", 1)])
    assert_same_rows(
        KeyedTable(new_warehouse, "keyed", df.schema, ["name"]).current(),
        [("a", 1), ("b", 2)],
    )


def test_warehouse_supports_orc_format(spark, warehouse, tmp_path):
    orc_warehouse = Warehouse(
        spark, warehouse.catalog, warehouse.schema, str(tmp_path), "orc"
    )
    assert_same_rows(
        orc_warehouse.overwrite("things", create_df(spark, SCHEMA, [("a", 1)])),
        [("a", 1)],
    )
    assert list(Path(tmp_path, "things").glob("*.orc"))


def test_uncommitted_partition_is_not_read(spark, placed):
    df = create_df(spark, SCHEMA, [("a", 1)])
    simulate_interrupted_write(spark, f"{placed.folder('things')}/batch_id=7")
    table = PartitionedTable(placed, "things", df.schema)
    assert table.finished() == [] and table.read().isEmpty()
    table.add(7, df)
    assert_same_rows(table.read(), [("a", 1, 7)])


def test_partition_values_support_arbitrary_strings(spark, placed):
    partition_values = ["2026-01-01T10:00", "a/b c", "it's 100%", "007"]
    table = PartitionedTable(
        placed, "things", create_df(spark, SCHEMA, []).schema, "run", "string"
    )
    for index, partition_value in enumerate([*partition_values, partition_values[1]]):
        table.replace(partition_value, create_df(spark, SCHEMA, [("a", index)]))
        assert_same_rows(table.partition(partition_value), [("a", index)])
    assert table.finished() == sorted(partition_values)


def test_keyed_table_upserts_deletes_and_compacts(spark, warehouse):
    def make_df(*rows):
        return create_df(spark, SCHEMA, rows)

    table = KeyedTable(
        warehouse, "things", make_df().schema, ["name"], batches_per_snapshot=2
    )
    table.seed(make_df(("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), ("c", 1)))
    table.seed(make_df(("ignored", 0)))
    table.apply(-5, make_df(("b", 3), (None, 3), (None, 4)))
    table.replace_keys(10, make_df(("c", 0), ("d", 0)), make_df(("d", 5)))
    table.apply(11, make_df(("d", 6)))
    table.apply(10, make_df(("replayed", 0)))
    expected = [("a", 1), ("a", 1), ("b", 3), (None, 3), (None, 4), ("d", 6)]
    assert_same_rows(spark.sql(f"SELECT * FROM {warehouse}.things"), expected)
    assert_same_rows(table.entries().filter("is_deleted").select("name"), [("c",)])
    with pytest.raises(ValueError, match="out of order"):
        table.apply(9, make_df())


def test_sources_enforce_declared_schema(spark, warehouse, tmp_path):
    fleet_df, sales_df = (
        create_df(spark, name, TABLES[name]) for name in ("fleet", "commercial_sales")
    )
    fleet_df.withColumn("valid_to", fleet_df.valid_to.cast("string")).write.parquet(
        str(tmp_path / "fleet.parquet")
    )
    fleet_df.write.parquet(str(tmp_path / "vehicles.parquet"))
    sources = Sources.in_folder(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="fleet.valid_to must be date, but is string"):
        sources.table("fleet")
    with pytest.raises(SchemaError, match="vehicles lacks .* model_type"):
        sources.table("vehicles")

    warehouse.overwrite(
        "commercial_sales", sales_df.selectExpr("1 AS extra", "* EXCEPT (loaded_at)")
    )
    assert_same_rows(
        Sources.in_schema(spark, str(warehouse)).sales, sales_df.drop("loaded_at")
    )


def test_sources_cast_compatible_types(spark):
    expected_df = create_df(spark, "demand_history", [("a", utc(2025, 3, 31), 2.0)])
    for month, quantity in (
        ("DATE'2025-03-31'", "2"),
        ("TIMESTAMP_NTZ'2025-03-31 00:00'", "2.0BD"),
    ):
        source_df = spark.sql(
            f"SELECT {quantity} AS y_demand, 'a' AS series_id, {month} AS ds"
        )
        history_df = Sources.of(spark, demand_history=source_df).history
        assert history_df.dtypes == expected_df.dtypes
        assert_same_rows(history_df, expected_df)
        with pytest.raises(SchemaError, match="demand_history.ds must be timestamp"):
            check_data_contract(source_df, "demand_history")


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_scratch_tables_are_deleted_on_context_exit_unless_kept(spark):
    with scratch.Scratch(spark) as scratch_space:
        temp_df = scratch_space.store(spark.range(3, numPartitions=1))
        retained_df = scratch_space.keep(temp_df.filter("id > 0"))
    assert not filesystem.exists(spark, temp_df.inputFiles()[0])
    assert_same_rows(retained_df, [(1,), (2,)])
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
