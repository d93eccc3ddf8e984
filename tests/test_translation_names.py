"""Translation pairs: a missing name stops the job, a missing description leaves the titles."""

import pytest
from pyspark.errors import PySparkException

from storeshift.operators.translations import pair_locales, translation_import

SCHEMA = "id long, sku string, name string, description string"


def test_missing_description_keeps_titles(spark):
    lines = spark.createDataFrame([(1, "A", "Mug", None), (2, "A_fr", "Tasse", "bleue")], SCHEMA)
    assert [tuple(r) for r in translation_import(pair_locales(lines)).collect()] == [("Mug", "Tasse")]


def test_missing_name_fails_with_the_sku(spark):
    lines = spark.createDataFrame([(1, "KT:1", "Mug", "a"), (2, "KT:1_fr", None, "b")], SCHEMA)
    with pytest.raises(PySparkException, match="KT:1"):
        translation_import(pair_locales(lines)).collect()
