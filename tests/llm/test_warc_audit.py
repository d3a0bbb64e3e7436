from tessera.llm.warc_audit import damaged_records


def test_only_damaged_records_are_found(spark):
    # Made-up records, of which some are deliberately corrupted in the replica.
    schema = "file string, offset long, record string, hash string"
    good = [(f, i * 90_000, f"record {f} {i}", "x") for f in ("a", "b", None) for i in range(120)]
    copy = {(f, o): [f, o, r, "y"] for f, o, r, _ in good}
    copy["a", 0][2] = "record a 0 "
    copy["b", 90_000 * 77][2] = None
    del copy["a", 90_000 * 119]
    copy["b", 45] = ["b", 45, "new", "y"]
    copy["c", 0] = ["c", 0, "new", "y"]
    original, replica = spark.createDataFrame(good, schema), spark.createDataFrame([tuple(r) for r in copy.values()], schema)
    assert {tuple(r) for r in damaged_records(original, replica).collect()} == {
        ("a", 0, "changed"), ("b", 90_000 * 77, "changed"), ("a", 90_000 * 119, "missing"), ("b", 45, "extra"), ("c", 0, "extra")}
    assert damaged_records(original, original).count() == 0
    assert damaged_records(original.limit(0), original.limit(0)).count() == 0
    assert damaged_records(original.limit(3), original.limit(0)).count() == 3


def test_repeated_and_empty_rows(spark):
    rows = spark.createDataFrame([(None, None, None), ("a", 5, "x"), ("a", 5, "x")], "file string, offset long, record string")
    assert damaged_records(rows, rows).count() == 0
    assert [r.state for r in damaged_records(rows, rows.distinct()).collect()] == ["changed"]
