"""Generic table upkeep on small made-up sheets, including odd rows."""

from tradewind.operators import tables as T

SHEET = "name string, value string, row int"


def _sheet(spark):
    rows = [("a", "x", 1), ("b", "y", 2), ("a", "z", 3), (None, "n", 4), ("c", None, 5)]
    return spark.createDataFrame(rows, SHEET)


def test_keep_last_and_retain(spark):
    last = {r["name"]: r["value"] for r in T.keep_last(_sheet(spark), ["name"], ["row"]).collect()}
    assert last == {"a": "z", "b": "y", None: "n", "c": None}
    assert sorted(r["row"] for r in T.retain_last(_sheet(spark), 2, ["row"]).collect()) == [4, 5]


def test_update_first_row_only_and_unknown_keys(spark):
    updates = spark.createDataFrame([("a", "new"), ("zzz", "nope")], "name string, value string")
    out = {r["row"]: r["value"] for r in T.update_by_key(_sheet(spark), updates, "name", "value", "row").collect()}
    assert out == {1: "new", 2: "y", 3: "z", 4: "n", 5: None}
    same = T.update_by_key(_sheet(spark), updates, "name", "missing_column", "row")
    assert sorted(same.collect(), key=_row) == sorted(_sheet(spark).collect(), key=_row)


def test_delete_lookup_and_append(spark):
    keys = spark.createDataFrame([("a",), ("a",)], "name string")
    assert sorted(r["row"] for r in T.delete_by_key(_sheet(spark), keys, "name").collect()) == [2, 4, 5]
    assert [r["row"] for r in T.lookup_by_key(_sheet(spark), "name", "a", "row").collect()] == [1]
    assert T.lookup_by_key(_sheet(spark), "name", "A", "row").count() == 0
    more = spark.createDataFrame([("d", 6)], "name string, row int")
    both = T.append_by_name(_sheet(spark), more)
    assert both.count() == 6 and both.where("row = 6").first()["value"] is None


def _row(r):
    return r["row"]
