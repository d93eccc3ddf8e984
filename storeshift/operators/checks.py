"""Failing a lazy plan from inside an expression.

Catalyst prunes unused columns, so a check only fires when it sits in a value the
result needs. ``guard`` wraps such a value: it returns ``value`` unless ``failed``
holds, in which case evaluating the row raises with ``message``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guard(value: Column, failed: Column, message: Column) -> Column:
    return F.when(failed, F.raise_error(message)).otherwise(value)
