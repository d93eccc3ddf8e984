"""storeshift: reshape online-store exports into shop-platform import tables on Spark.

The package turns a store's catalog exports, later change exports, site users and
customer profiles into product, translation and customer import tables, plus the
audits a migration team runs before cut-over. Every job is a lazy Spark plan built
from DataFrame operators:

* ``functions``  column expressions (slugs, entity decoding, SKU grammar, ...)
* ``sources``    table loaders and CSV readers/writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir, ...)``
* ``streaming``  Structured Streaming jobs for change exports and memberships
"""

__version__ = "0.1.0"
