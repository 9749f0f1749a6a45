"""Tests for the Table sink, including snapshot isolation and idempotent batch replay."""

import random
from pathlib import Path

import pytest

from slotsync.sinks.table import BatchId, Table
from tests.rows import make_df, values

SCHEMA = "k int, v int"


def make_incompressible_df(spark, num_keys, seed):
    """Return rows with keys 0 to num_keys - 1 and hashed values that do not compress."""
    return spark.range(num_keys, numPartitions=1).selectExpr(
        "int(id) AS k", f"hash(id, {seed}) AS v"
    )


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "table")
    seeded_table.replace(make_df(spark, SCHEMA, [(1, 10), (2, 20)]))
    return seeded_table


@pytest.mark.parametrize("layout", ["broadcast", "shuffled", "bucketed"])
def test_random_appends_and_upserts_match_in_memory_model(spark, tmp_path, layout):
    rng, expected = random.Random(5), []
    for step in range(14):
        table = Table(
            spark, tmp_path, max_parts=3, broadcast_bytes=1000 * (layout == "broadcast")
        )
        rows = [
            (key, step) for key in rng.sample([None, 1, 2, 3, 4, 5], rng.randrange(4))
        ]
        if step % 3:
            table.upsert(make_df(spark, SCHEMA, rows), "k")
            expected = [
                row for row in expected if row[0] is None or row[0] not in dict(rows)
            ]
        else:
            table.append(make_df(spark, SCHEMA, rows))
        if layout == "bucketed" and step == 2:
            table.bucket_by("k")
        expected += rows
        assert sorted(values(table.read()), key=repr) == sorted(expected, key=repr)


def test_small_patches_are_merged_without_rewriting_base_files(spark, tmp_path):
    table = Table(spark, tmp_path, max_parts=3)

    def upsert_and_list_files(num_keys, seed):
        table.upsert(make_incompressible_df(spark, num_keys, seed), "k")
        return set(table.read().inputFiles())

    base_files = upsert_and_list_files(20_000, 0)
    for step in range(1, 6):
        assert base_files < upsert_and_list_files(step, step)
    upsert_and_list_files(15_000, 6)
    assert not base_files & upsert_and_list_files(1, 6)
    expected_df = make_incompressible_df(spark, 15_000, 6).union(
        make_incompressible_df(spark, 20_000, 0).filter("k >= 15000")
    )
    assert values(table.read()) == values(expected_df)


def test_part_count_stays_bounded_after_many_batches(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_num in range(100):
        table.append(
            spark.range(batch_num, batch_num + 1, numPartitions=1),
            BatchId("stream", batch_num),
        )
    table.expire()
    assert len(list((tmp_path / "data").iterdir())) <= 16
    assert values(table.read(), "id") == list(range(100))


@pytest.mark.parametrize("bucketed", [False, True])
def test_task_count_scales_with_table_size_without_changing_results(
    spark, tmp_path, bucketed
):
    task_counts, results = [], []
    for num_keys in (3_000, 30_000):
        table = Table(
            spark, tmp_path / str(num_keys), broadcast_bytes=0, task_bytes=16_000
        )
        table.replace(make_incompressible_df(spark, num_keys, 0))
        if bucketed:
            table.bucket_by("k")
        base_files = set(table.read().inputFiles())
        table.upsert(make_incompressible_df(spark, 100, 1), "k")
        assert base_files < set(table.read().inputFiles())
        task_counts.append(
            len(base_files) if bucketed else table.read().rdd.getNumPartitions()
        )
        results.append(values(table.read().filter("k < 3000")))
    assert task_counts[1] >= 7 * task_counts[0] and results[0] == results[1]


def test_compaction_recomputes_bucket_count(spark, table):
    table = Table(spark, table.path, task_bytes=16_000)
    table.bucket_by("k")
    table.append(make_incompressible_df(spark, 10_000, 0))
    table.compact()
    assert len(table.read().inputFiles()) > 4


def test_bucketed_table_groups_appended_rows_with_existing_rows(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, 11)]), "k")
    with pytest.raises(ValueError, match="keyed by"):
        table.bucket_by("v")
    Table(spark, table.path, task_bytes=500).bucket_by("k")
    table.append(make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    assert values(table.read().groupBy("k").sum("v")) == [(1, 12), (2, 22)]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.upsert(make_df(spark, SCHEMA, [(1, 11)]), "k")
    table.replace(table.read().selectExpr("k", "v + 1 AS v"))
    assert values(snapshot_df) == [(1, 10), (2, 20)]
    assert values(table.read()) == [(1, 12), (2, 21)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(id) AS k", "int(if(id = 7, raise_error('lost task'), id)) AS v"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost task"):
            write(failing_df)
    assert (table.version, values(table.read())) == (1, [(1, 10), (2, 20)])


def test_batch_replay_is_idempotent(spark, table):
    df = make_df(spark, SCHEMA, [(3, 30)])
    batch_ids = [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ]
    assert [
        Table(spark, table.path).append(df, batch_id) for batch_id in batch_ids
    ] == [1, 0, 1, 1, 0]


@pytest.mark.parametrize("max_parts", [1, 16])
def test_upsert_actions_are_counted_and_can_be_read_back(spark, table, max_parts):
    table = Table(spark, table.path, max_parts)
    table.upsert(make_df(spark, SCHEMA + ", action string", [(2, 21, "updated")]), "k")
    previous_version = table.version
    changes_df = make_df(
        spark, SCHEMA + ", action string", [(1, 11, "updated"), (3, 30, "inserted")]
    )
    assert +table.upsert(changes_df, "k") == {"rows": 2, "updated": 1, "inserted": 1}
    assert values(table.read(since=previous_version)) == [
        (1, 11, "updated"),
        (2, 21, "kept"),
        (3, 30, "inserted"),
    ]
    assert table.read().columns == ["k", "v"]


@pytest.mark.parametrize(
    "limits", [{}, {"max_parts": 1}, {"max_parts": 2}, {"broadcast_bytes": 99}]
)
def test_actions_since_version_are_unaffected_by_limits_and_rewrites(
    spark, table, limits
):
    table = Table(spark, table.path, **limits)
    versions = []
    for keys in [(1, 3), (4, 5)]:
        versions.append(table.version)
        rows = [(key, 0, "updated") for key in keys]
        table.upsert(make_df(spark, SCHEMA + ", action string", rows), "k")
    for rewrite in (lambda: None, table.compact, lambda: table.bucket_by("k")):
        rewrite()
        updated_keys = [
            values(table.read(since=v).filter("action = 'updated'"), "k")
            for v in versions
        ]
        assert updated_keys == [[1, 3, 4, 5], [4, 5]]


def test_empty_upsert_does_not_create_new_version(spark, table):
    table.upsert(make_df(spark, SCHEMA), "k")
    assert table.version == 1


def test_writes_reject_incompatible_schema_or_key(spark, table):
    for schema in ("k int, v string", "k int, other int"):
        with pytest.raises(ValueError, match="has no columns"):
            table.append(make_df(spark, schema))
    with pytest.raises(ValueError, match="named action"):
        table.replace(make_df(spark, "action string"))
    table.upsert(make_df(spark, SCHEMA, [(1, 11)]), "k")
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(make_df(spark, SCHEMA), "v")


def test_creating_existing_table_or_reading_missing_table_raises(
    spark, table, tmp_path
):
    with pytest.raises(FileExistsError):
        table.create({"k": "int"})
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "missing").read()


def test_compaction_writes_plain_parquet_and_preserves_source_files(spark, tmp_path):
    source_path = str(tmp_path / "source")
    make_df(spark, SCHEMA, [(1, 10), (2, 20)]).write.parquet(source_path)
    table = Table(spark, tmp_path / "table").create(
        {"k": "int", "v": "int"}, source_path
    )
    table.upsert(make_df(spark, SCHEMA, [(1, 11)]), "k")
    table.compact()
    (patch_path,) = table.unused_paths()
    assert table.path in patch_path and values(
        spark.read.parquet(patch_path), "k", "v"
    ) == [(1, 11)]
    assert (table.expire(), table.expire()) == ([patch_path], [])
    assert values(spark.read.parquet(f"{table.path}/data/*"), "k", "v") == [
        (1, 11),
        (2, 20),
    ]
    assert values(spark.read.parquet(source_path)) == [(1, 10), (2, 20)]


def test_orphan_directories_from_other_processes_are_listed_but_not_deleted(table):
    (orphan_dir := Path(table.path, "data", "from-an-earlier-run")).mkdir()
    assert table.expire() == [] and orphan_dir.exists()
    assert table.unused_paths() == [f"file:{orphan_dir}"]
