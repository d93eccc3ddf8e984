"""Product import part files: every handle in one file, rows in import order, nothing lost."""

import glob
import os
import tempfile

import pandas as pd

from storeshift.plans.exports import export_file_summary, product_export_files
from storeshift.plans.products import product_import


def test_part_files_keep_products_whole_and_ordered(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "products")
    product_export_files(spark, sf001, folder, blog_id=1, files=4)
    summary = export_file_summary(spark, folder).collect()
    assert all(r["handles_in_other_files"] == 0 for r in summary)
    expected = product_import(spark, sf001, 1)
    assert sum(r["rows"] for r in summary) == expected.count()

    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(parts) > 1
    seen = set()
    frames = []
    for path in parts:
        pdf = pd.read_csv(path, dtype=str, keep_default_na=False)
        assert list(pdf.columns) == expected.columns
        handles = pdf["Handle"].tolist()
        assert handles == sorted(handles)
        assert not (set(handles) & seen)
        seen |= set(handles)
        frames.append(pdf)
    got = pd.concat(frames)
    assert sorted(got["Handle"]) == sorted(r["Handle"] for r in expected.select("Handle").collect())
