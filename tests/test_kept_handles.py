from storeshift.operators.handles import keep_handles


def test_imported_products_keep_their_handles(spark):
    imported = spark.createDataFrame([(1, "mug1"), (2, "mug2"), (3, "cup")], "id long, handle string")
    rows = spark.createDataFrame(
        [(1, "mug"), (2, "renamed"), (3, "cup"), (10, "mug1"), (11, "bowl"), (12, "plate"), (13, "plate")],
        "id long, slug string")
    found = {r["id"]: r["handle"] for r in keep_handles(rows, imported).collect()}
    assert found == {1: "mug1", 2: "mug2", 3: "cup", 10: "mug1-10", 11: "bowl", 12: "plate-12", 13: "plate-13"}


def test_no_handle_is_given_twice(spark):
    imported = spark.createDataFrame([(1, "mug"), (2, "mug-7"), (3, "mug-7-7")], "id long, handle string")
    rows = spark.createDataFrame(
        [(1, "mug"), (2, "mug-7"), (3, "x"), (7, "mug"), (8, "bowl"), (9, "bowl"), (10, "bowl-9"), (11, None), (12, None)],
        "id long, slug string")
    found = {r["id"]: r["handle"] for r in keep_handles(rows, imported).collect()}
    assert found[7] == "mug-7-7-7" and found[10] == "bowl-9" and found[9] == "bowl-9-9"
    assert len(set(found.values())) == len(found)
