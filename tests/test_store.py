"""Tests for the table store: publishing, upserts, and the state left by an interrupted run."""

from types import SimpleNamespace

import pytest

from askmill.session import session_settings
from askmill.sources.folders import Folder
from askmill.sources.store import MOST_CHANGE_SETS, Store, StoredTable
from askmill.workspace import SHARED_FOLDER_SETTING, make_unique_path, get_shared_folder
from tests.support import assert_rows, count_scanned_rows, table

SCHEMA = "id BIGINT, value STRING"
KEYED = StoredTable("keyed", SCHEMA, key=["id"])
LOG = StoredTable("log", SCHEMA)


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "store"))


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, SCHEMA, values)


def test_unwritten_table_is_empty(opened):
    assert opened().version == -1
    assert opened().read(KEYED).dtypes == [("id", "bigint"), ("value", "string")]
    assert opened().read(KEYED).isEmpty()


def test_multi_table_writes_are_published_atomically(opened, rows):
    store = opened()
    store.replace(KEYED, rows((1, "a")))
    store.append(LOG, rows((1, "x")))
    store.append(LOG, rows((1, "x")))
    assert_rows(store.read(KEYED), [(1, "a")])
    assert opened().read(KEYED).isEmpty() and opened().read(LOG).isEmpty()
    store.publish()
    assert_rows(opened().read(KEYED), [(1, "a")])
    assert_rows(opened().read(LOG), [(1, "x"), (1, "x")])


def test_upsert_applies_deletes_before_inserts_and_updates(opened, rows):
    store = opened()
    store.upsert(KEYED, rows((1, "a"), (2, "b"), (3, "c"), (4, "d")))
    store.upsert(
        KEYED,
        rows((2, None), (3, "again"), (5, "new")),
        remove=rows((3, None), (4, None)),
    )
    store.upsert(KEYED, rows((4, "back")), remove=rows((5, None)))
    assert_rows(store.read(KEYED), [(1, "a"), (2, None), (3, "again"), (4, "back")])


def test_many_upserts_are_compacted_into_one_folder(opened, rows):
    store = opened()
    for i in range(MOST_CHANGE_SETS + 1):
        store.upsert(KEYED, rows((i, "own"), (-1, str(i))).coalesce(1))
    store.publish()
    compacted = opened().read(KEYED)
    assert_rows(
        compacted,
        [
            (-1, str(MOST_CHANGE_SETS)),
            *((n, "own") for n in range(MOST_CHANGE_SETS + 1)),
        ],
    )
    assert len({path.rpartition("/")[0] for path in compacted.inputFiles()}) == 1
    assert len(opened().unused_folders()) == MOST_CHANGE_SETS + 1


@pytest.mark.parametrize("kind", [KEYED, LOG], ids=["upserts", "appends"])
def test_small_changes_are_compacted_without_rewriting_large_base(
    spark, opened, rows, monkeypatch, kind
):
    monkeypatch.setattr("askmill.sources.store.MOST_CHANGE_SETS", 3)
    store = opened()
    store.replace(kind, spark.range(10, 50_000).selectExpr("id", "'large' AS value"))
    base_files = set(store.read(kind).inputFiles())
    for i in range(5):
        if kind.key:
            store.upsert(kind, rows((i, "small")), remove=rows((10 + i, None)))
        else:
            store.append(kind, rows((i, "small")))
    files = set(store.read(kind).inputFiles())
    assert base_files < files and len({path.rpartition("/")[0] for path in files}) <= 3
    assert_rows(store.read(kind).filter("id < 10"), [(i, "small") for i in range(5)])
    assert store.read(kind).count() == (49_990 if kind.key else 49_995)


def test_read_matching_avoids_full_scan_for_small_batch(spark, opened, rows):
    store = opened()
    with session_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        store.replace(
            KEYED,
            spark.range(400_000).selectExpr(
                "id * 7919 % 400000 AS id", "'old' AS value"
            ),
        )
    store.upsert(KEYED, rows((5, "new"), (6, "other")), remove=rows((200_000, None)))
    matched = store.read_matching(
        KEYED, rows((5,), (200_000,), (399_999,), (None,)).select("id")
    )
    assert_rows(matched, [(5, "new"), (399_999, "old")])
    assert 0 < count_scanned_rows(matched) < 4_000


def test_opening_store_probes_few_manifests(opened, monkeypatch):
    store = opened()
    original_has = Folder.has
    probed = []
    for version in range(70):
        store.publish()
        assert opened().version == version
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: probed.append(name) or original_has(folder, name),
    )
    assert opened().version == 69 and len(probed) <= 16


def test_conflicting_publish_fails_instead_of_overwriting(opened, rows):
    first_writer, second_writer = opened(), opened()
    first_writer.replace(KEYED, rows((1, "first")))
    second_writer.replace(KEYED, rows((1, "second")))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert_rows(opened().read(KEYED), [(1, "first")])


def test_rejects_append_to_keyed_table_and_upsert_to_unkeyed_table(opened, rows):
    with pytest.raises(ValueError, match="upserted"):
        opened().append(KEYED, rows())
    with pytest.raises(ValueError, match="no key"):
        opened().upsert(LOG, rows())


def test_unique_paths_are_under_session_shared_folder(spark):
    first = make_unique_path(spark, "work")
    second = make_unique_path(spark, "work")
    assert first != second and first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_shared_folder_has_no_local_fallback_on_cluster():
    # Stub a SparkSession running on a cluster.
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(conf={}, sparkContext=stub_context)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(stub_session)
