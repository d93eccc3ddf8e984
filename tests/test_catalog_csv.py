from storeshift.session import scratch_dir
from storeshift.sources.csv_files import header_line, read_catalog_csv, write_text_file


def test_a_catalog_with_six_attribute_slots(spark):
    slots = range(1, 7)
    headers = ["ID", "SKU", "Name"] + [h for n in slots for h in (f"Attribute {n} name", f"Attribute {n} value(s)")]
    path = f"{scratch_dir(spark, 'test-csv')}/catalog.csv"
    write_text_file(spark, path, header_line(headers) + "7,007,Mug," + ",".join(f"key{n},value{n}" for n in slots) + "\n")
    row, = read_catalog_csv(spark, path).collect()
    assert (row["id"], row["sku"]) == (7, "007")
    assert [(row[f"attr_{n}_name"], row[f"attr_{n}_value"]) for n in slots] == [(f"key{n}", f"value{n}") for n in slots]
