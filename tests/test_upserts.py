from pathlib import Path

import pytest

from tests.support import Stop, rows, fail_on_nth_call
from tillwise.operators.columns import create_local_dataframe
from tillwise.sources import files
from tillwise.sources.upserts import (
    Delivery,
    KeyedTable,
    UpsertFolder,
    increment_totals,
)

TOTALS = KeyedTable("totals", ("name",), "name string, amount bigint")


def add(store, batch_id, **amounts):
    increments_df = create_local_dataframe(
        store.spark, list(amounts.items()), TOTALS.schema
    )
    store.upsert(
        Delivery("test", batch_id),
        {TOTALS: lambda: increment_totals(store, TOTALS, increments_df)},
    )


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    store = UpsertFolder(spark, str(tmp_path))
    assert rows(store.read(TOTALS)) == []
    add(store, 0, a=1, b=1, c=1)
    add(store, 1, a=10)
    add(store, 2, a=100, d=1)
    reopened = UpsertFolder(spark, str(tmp_path))
    assert dict(rows(reopened.read(TOTALS))) == {"a": 111, "b": 1, "c": 1, "d": 1}
    assert reopened.history(TOTALS).count() == 6
    assert reopened.has_applied(Delivery("test", 1))
    assert not reopened.has_applied(Delivery("test", 3))
    assert not reopened.has_applied(Delivery("other"))


def test_compaction_skips_large_version_until_newer_data_exceeds_it(spark, tmp_path):
    def get_versions():
        return {version for (version,) in rows(store.history(TOTALS), "_version")}

    def make_amounts(count):
        return dict.fromkeys(map(str, range(count)), 1)

    store = UpsertFolder(spark, str(tmp_path), max_folders=3)
    for batch_id, amounts in enumerate(
        [make_amounts(2000), make_amounts(1), make_amounts(2), make_amounts(6000)]
    ):
        add(store, batch_id, **amounts)
    assert get_versions() == {1, 4}
    assert [int(Path(path).name[:10]) for path in store.superseded_folders()] == [2, 3]
    for batch_id in (4, 5):
        add(store, batch_id, **make_amounts(1))
    assert get_versions() == {6}
    assert UpsertFolder(spark, str(tmp_path)).version == 6
    totals = dict(rows(store.read(TOTALS)))
    assert [totals[name] for name in ("0", "1", "1999", "5999")] == [6, 3, 2, 1]
    assert sum(totals.values()) == 8005


def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch):
    fail_on_nth_call(monkeypatch, files, "create_text", call=1)
    with pytest.raises(Stop):
        add(UpsertFolder(spark, str(tmp_path)), 0, a=1)
    store = UpsertFolder(spark, str(tmp_path))
    assert not store.has_applied(Delivery("test"))
    add(store, 0, a=1)
    assert rows(store.read(TOTALS)) == [("a", 1)]


def test_store_rejects_tables_from_another_job(spark, tmp_path):
    store = UpsertFolder(spark, str(tmp_path))
    add(store, 0, a=1)
    other_table = KeyedTable("other", ("id",), "id bigint")
    with pytest.raises(ValueError, match="totals"):
        store.upsert(Delivery("other"), {other_table: lambda: spark.range(1)})


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_writer = UpsertFolder(spark, str(tmp_path))
    first_writer = UpsertFolder(spark, str(tmp_path))
    add(first_writer, 0, a=1)
    with pytest.raises(FileExistsError):
        add(stale_writer, 0, a=2)
    assert rows(UpsertFolder(spark, str(tmp_path)).read(TOTALS)) == [("a", 1)]
