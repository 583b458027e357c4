from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from reelmart.operators.rows import create_literal_df
from reelmart.runtime.files import SharedPath
from reelmart.runtime.scratch import (
    materialize,
    materialize_measured,
    scratch_scope,
    get_shared_folder,
)
from reelmart.sinks.incremental import (
    DELETED_COLUMN,
    KeyedTable,
    LiveView,
    update_running_totals,
    open_append_table,
)
from reelmart.sinks.journal import ConcurrentWriteError, Journal
from reelmart.sinks.warehouse import Warehouse, resolve_layer_database
from tests.helpers import assert_same_rows


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_layer_name_is_normalized_and_defaults_to_staged():
    assert (resolve_layer_database(" MAIN "), resolve_layer_database(None)) == (
        "main",
        "staged",
    )
    with pytest.raises(ValueError):
        resolve_layer_database("../main")


def test_table_replacement_uses_at_most_two_slots(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"))
    for n in range(1, 4):
        assert warehouse.materialize_table(spark.range(n), "numbers").count() == n
    assert sorted(path.name for path in tmp_path.glob("*/staged/numbers/*")) == [
        "blue",
        "catalog",
        "green",
    ]
    assert warehouse.materialize_table(
        spark.range(1).toDF("renamed"), "numbers"
    ).columns == ["renamed"]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.materialize_table(spark.range(2), "numbers", "main")
    with pytest.raises(PySparkException, match="stop"):
        warehouse.materialize_table(make_failing_df(spark), "numbers", "main")
    assert_same_rows(spark.table("main.numbers"), [(0,), (1,)])


def test_concurrent_writer_does_not_overwrite_staged_candidate(spark, warehouse):
    first = warehouse.stage(spark.range(1), "numbers")
    second = Warehouse(spark, warehouse.root).stage(spark.range(2), "numbers")
    assert [warehouse.publish(candidate).count() for candidate in (first, second)] == [
        1,
        2,
    ]


def test_replace_all_publishes_nothing_if_any_write_fails(spark, warehouse):
    warehouse.replace_all({"one": spark.range(1), "two": spark.range(1)}, "main")
    with pytest.raises(PySparkException, match="stop"):
        warehouse.replace_all(
            {"one": spark.range(2), "two": make_failing_df(spark)}, "main"
        )
    assert [spark.table(f"main.{name}").count() for name in ("one", "two")] == [1, 1]
    assert warehouse.stage(spark.range(3), "one", "main").slot == "green"


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.range(2).write.saveAsTable("default.precious")
    with pytest.raises(FileExistsError, match="not an external table"):
        warehouse.materialize_table(spark.range(5), "precious", "default")
    assert spark.table("default.precious").count() == 2


def test_attach_all_restores_tables_and_views_in_empty_catalog(
    spark, warehouse, tmp_path
):
    spark.range(10, 12).write.parquet(f"{tmp_path}/outside")
    warehouse.link_table("more", "spare", f"{tmp_path}/outside", spark.range(0).schema)
    warehouse.materialize_table(spark.range(4), "numbers", "spare")
    warehouse.materialize_view(
        "pooled",
        "SELECT * FROM spare.numbers UNION ALL SELECT * FROM spare.more",
        "spare",
    )
    warehouse.materialize_view(
        "evens", "SELECT * FROM spare.pooled WHERE id % 2 = 0", "spare"
    )
    warehouse.stage(spark.range(1), "never_published", "spare")
    for drop_target in (
        "VIEW spare.evens",
        "VIEW spare.pooled",
        "TABLE spare.numbers",
        "TABLE spare.more",
    ):
        spark.sql(f"DROP {drop_target}")

    Warehouse(spark, warehouse.root).attach_all()
    assert_same_rows(spark.table("spare.evens"), [(0,), (2,), (10,)])


def test_reopened_journal_recovers_last_entry(spark, tmp_path):
    for index in range(10):
        journal = Journal(spark, str(tmp_path))
        assert (journal.length, journal.last) == (
            index,
            {"n": index - 1} if index else None,
        )
        journal.append({"n": index})


def test_journal_rejects_concurrent_append(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    first.append({"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        second.append({"by": "second"})
    reopened = Journal(spark, str(tmp_path))
    assert (reopened.length, reopened.last) == (1, {"by": "first"})


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = open_append_table(spark, str(tmp_path), "growing", "id long")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert_same_rows(table.read(before=1), [(0,)])
    spark.range(5).write.parquet(f"{tmp_path}/live/growing/table/batch_id=2")
    assert_same_rows(spark.table("live.growing"), [(0,), (1,)])


@pytest.mark.parametrize("n_parts", [1, 3])
def test_keyed_table_matches_reference_model_across_merges_and_compactions(
    spark, tmp_path, n_parts
):
    view = LiveView(Warehouse(spark, str(tmp_path / "it's odd")), "keyed")
    table = KeyedTable(
        spark, view.folder, "k int, v string", ["k"], view, n_parts, max_change_sets=2
    )
    rows = [(1, "a"), (1, "twin"), (2, "b"), (2, "twin"), (None, "null")]
    table.load(create_literal_df(spark, rows, table.schema))
    for changes in [
        {1: "c", 3: "d"},
        {3: None, None: "e"},
        {3: "f"},
        {},
        {None: None, 1: "g"},
        {9: None},
    ]:
        change_rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            create_literal_df(
                spark, change_rows, f"k int, v string, {DELETED_COLUMN} boolean"
            )
        )
        removed, added = [row for row in rows if row[0] in changes], [
            row for row in changes.items() if row[1]
        ]
        rows = [row for row in rows if row not in removed] + added
        assert_same_rows(table.read(), rows)
        assert_same_rows(spark.table("live.keyed"), rows)
        assert_same_rows(
            table.last_change(),
            [(*row, -1) for row in removed] + [(*row, 1) for row in added],
        )


def test_single_key_batch_reads_and_rewrites_only_its_partition(spark, tmp_path):
    def get_partitions(files):
        return {
            name
            for file in files
            for name in str(file).split("/")
            if name.startswith("_part=")
        }

    table = KeyedTable(
        spark, str(tmp_path), "id long", ["id"], n_parts=8, max_change_sets=1
    )
    batch_df = spark.range(7, 8)
    table.load(spark.range(100))
    initial_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        table.merge(batch_df)
    changed_partitions = get_partitions(
        set(tmp_path.rglob("*.parquet")) ^ initial_files
    )
    assert (
        len(get_partitions(initial_files)) == 8
        and len(changed_partitions) == 1
        and table.read().count() == 100
    )
    assert (
        get_partitions(table.read_around(batch_df).inputFiles())
        == get_partitions(table.last_change().inputFiles())
        == changed_partitions
    )


def test_failed_or_replayed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.merge(spark.range(1), batch_id=0)
    with pytest.raises(PySparkException, match="stop"):
        table.merge(make_failing_df(spark), batch_id=1)
    table.merge(spark.range(5), batch_id=0)
    assert table.last_batch == 0
    assert_same_rows(table.read(), [(0,)])


def test_running_totals_write_only_changed_keys_and_delete_zero_counts(spark, tmp_path):
    totals = KeyedTable(spark, str(tmp_path), "k string, n long", ["k"])
    update_running_totals(
        totals,
        create_literal_df(
            spark, [("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 1)], totals.schema
        ),
        0,
    )
    update_running_totals(
        totals,
        create_literal_df(
            spark, [("b", -1), ("c", 1), ("c", -1), (None, 2)], totals.schema
        ),
        1,
    )
    assert_same_rows(totals.read(), [("a", 2), ("c", 1), (None, 3)])
    assert_same_rows(totals.last_change(), [("b", 1, -1), (None, 1, -1), (None, 3, 1)])


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, metrics = materialize_measured(spark.range(4), top=F.max("id"))
    assert metrics == {"n_rows": 4, "top": 3}
    shared_folder = str(SharedPath(spark, get_shared_folder(spark)))
    assert all(
        str(SharedPath(spark, file)).startswith(shared_folder)
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_intermediates_and_retains_result(spark):
    with scratch_scope(spark) as retain:
        intermediate_df = materialize(spark.range(4))
        files = intermediate_df.inputFiles()
        result_df = retain(intermediate_df.filter("id > 0"))
    assert result_df.count() == 3 and not any(
        SharedPath(spark, file).exists() for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
