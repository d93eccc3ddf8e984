"""CSV import and export files.

Writers keep text byte for byte: fields are quoted only when they hold a quote,
separator or line break, quotes are doubled, edge spaces are kept, and null and ''
both become an empty field. Readers take a fixed header-to-column mapping and turn
the usual missing-value tokens into nulls.

Files are moved with the Hadoop file system API, so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeshift.schemas import (ATTRIBUTE_SLOTS, CATALOG_CSV_HEADERS, CATALOG_SCHEMA,
                                MISSING_VALUE_TOKENS)

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# --- file system helpers --------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def _move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file in one step: readers of ``dst`` see the earlier file or the new one."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    options = gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fs.makeQualified(s), fs.makeQualified(d), options)


def replace_folder(spark: SparkSession, staged: str, folder: str) -> None:
    """Put a complete folder in the place of ``folder``; what was there stays beside it as ``<folder>.before-<id>``."""
    fs, s = _fs(spark, staged)
    _, d = _fs(spark, folder.rstrip("/"))
    fs.mkdirs(d.getParent())
    if fs.exists(d) and not fs.rename(d, _fs(spark, f"{folder.rstrip('/')}.before-{uuid.uuid4().hex}")[1]):
        raise OSError(f"could not move the earlier {folder}")
    if not fs.rename(s, d):
        raise OSError(f"could not move {staged} to {folder}")


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this module created in the same call."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


# --- writers --------------------------------------------------------------------------

def with_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename columns to file headers (columns not in ``headers`` keep their name)."""
    return df.select(*[F.col(f"`{c}`").alias(headers.get(c, c)) for c in df.columns])


def write_csv_folder(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write part files with a header each (the scalable default)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(folder)


def header_line(columns: Sequence[str]) -> str:
    def q(c: str) -> str:
        return '"' + c.replace('"', '""') + '"' if re.search(r'[",\r\n]', c) else c
    return ",".join(q(c) for c in columns) + "\n"


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file at ``path`` (header included, also when there are no rows).

    One task writes the rows, as a single-file import format requires; the steps before stay parallel.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    df.repartition(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staging)
    parts = [f for f in list_files(spark, staging) if f.rsplit("/", 1)[-1].startswith("part-")]
    if parts:
        _move(spark, parts[0], path)
    else:
        write_text_file(spark, path, header_line(df.columns))
    _remove_own_folder(spark, staging)
    return path


def write_csv_per_key(df: DataFrame, key: str, folder: str, file_name: str,
                      keys: Iterable | None = None, order: Sequence[Column] = (), columns: Sequence[str] | None = None) -> dict:
    """Write one CSV file per value of ``key`` into ``folder``; returns {value: path}.

    ``file_name`` is a format string with ``{key}``. Rows of one value go to one task
    (one file per value, without the key column); values listed in ``keys`` that have
    no rows get a header-only file. Rows of a file stand in the given order, which may use
    columns that aren't among the written ``columns``.
    """
    spark = df.sparkSession
    dealt = df.repartition(F.col(key)).sortWithinPartitions(key, *order).select(
        key, *[F.col(f"`{c}`") for c in columns or df.columns if c != key])
    staging = f"{folder.rstrip('/')}/.staging-{uuid.uuid4().hex}"
    dealt.write.mode("overwrite").partitionBy(key).options(**CSV_WRITE_OPTIONS).csv(staging)
    columns = [c for c in dealt.columns if c != key]
    written = {}
    for sub in list_files(spark, staging):
        leaf = sub.rstrip("/").rsplit("/", 1)[-1]
        if not leaf.startswith(f"{key}="):
            continue
        value = leaf.split("=", 1)[1]
        parts = [f for f in list_files(spark, sub) if f.rsplit("/", 1)[-1].startswith("part-")]
        dst = f"{folder.rstrip('/')}/{file_name.format(key=value)}"
        _move(spark, parts[0], dst)
        written[value] = dst
    for value in keys or []:
        if str(value) not in written:
            dst = f"{folder.rstrip('/')}/{file_name.format(key=value)}"
            write_text_file(spark, dst, header_line(columns))
            written[str(value)] = dst
    _remove_own_folder(spark, staging)
    return written


# --- catalog export reader ------------------------------------------------------------

def attribute_slots(headers: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of the name and value header of each attribute slot; unequal counts fail."""
    names = [i for i, h in enumerate(headers) if h.endswith(" name")]
    values = [i for i, h in enumerate(headers) if h.endswith("value(s)")]
    if len(names) != len(values):
        raise ValueError(f"attribute headers do not pair up: {len(names)} names, {len(values)} values")
    return list(zip(names, values))


def catalog_header_map(headers: Sequence[str]) -> dict[str, str]:
    """Map a catalog CSV header to catalog columns; attribute headers pair by position.

    Attribute headers end in `` name`` and ``value(s)``; unequal counts fail before any
    row is read.
    """
    slots = attribute_slots(headers)
    mapping = {h: CATALOG_CSV_HEADERS[h] for h in headers if h in CATALOG_CSV_HEADERS}
    for n, (name, value) in enumerate(slots, start=1):
        mapping[headers[name]] = f"attr_{n}_name"
        mapping[headers[value]] = f"attr_{n}_value"
    return mapping


def catalog_csv_headers(slots: int = ATTRIBUTE_SLOTS) -> dict[str, str]:
    """Catalog column -> CSV header, in export order."""
    inverse = {v: k for k, v in CATALOG_CSV_HEADERS.items()}
    for n in range(1, slots + 1):
        inverse[f"attr_{n}_name"] = f"Attribute {n} name"
        inverse[f"attr_{n}_value"] = f"Attribute {n} value(s)"
    return {f.name: inverse[f.name] for f in CATALOG_SCHEMA.fields}


def read_catalog_csv(spark: SparkSession, paths: str | Sequence[str],
                     tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Read catalog export CSV files (all with one header) into the catalog schema.

    Every field is read as text, so a SKU like ``007`` stays text; an empty field or a
    missing-value token becomes null, then columns are cast to the catalog types. Attribute
    slots beyond the schema's follow as ``attr_4_name``, ``attr_4_value`` and so on. Quoted
    fields may hold line breaks, which makes each file one split: deliver large exports
    as many files.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(paths if isinstance(paths, str) else list(paths))
    mapping = catalog_header_map(raw.columns)
    missing = set(CATALOG_SCHEMA.fieldNames()) - set(mapping.values())
    more = [T.StructField(c, T.StringType()) for c in mapping.values() if c not in CATALOG_SCHEMA.fieldNames()]
    cols = []
    for field in CATALOG_SCHEMA.fields + more:
        if field.name in missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        header = next(h for h, c in mapping.items() if c == field.name)
        text = F.col(f"`{header}`")
        value = F.when((text == "") | text.isin(*tokens), F.lit(None)).otherwise(text)
        cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


DELIVERED_FIELDS = [f for f in CATALOG_SCHEMA.fields
                    if f.name in CATALOG_CSV_HEADERS.values() and f.name not in ("blog_id", "exported_at")]


def parse_catalog_files(files: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Typed catalog records of delivered CSV files (see ``catalog_file_records``).

    A number that can't be read fails the job; ``readable_records`` sets such records aside.
    """
    return _typed(catalog_file_records(files, tokens), {f.name: F.col(f.name).cast(f.dataType) for f in DELIVERED_FIELDS})


def _typed(records: DataFrame, values: dict[str, Column]) -> DataFrame:
    rest = [c.alias(name) for name, c in values.items() if name != "id"]
    return records.select(values["id"].alias("id"), "blog_id", *rest, "attributes", "delivered_at")


def readable_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records, and those set aside for a number that can't be read or a missing ID.

    The latter keep all fields as text, with the ``reason``.
    """
    values = {f.name: F.col(f.name).try_cast(f.dataType) for f in DELIVERED_FIELDS}
    bad = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(f"unreadable number: {name}")) for name, value in values.items()]
    reason = F.coalesce(*bad, F.when(F.col("id").isNull(), F.lit("no ID")))
    return _typed(records.where(reason.isNull()), values), records.withColumn("reason", reason).where("reason is not null")


def catalog_file_records(files: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Catalog records, as text, of whole CSV files held in rows (``file_name, blog_id, delivered_at, content``).

    Fields are found by header, so files may differ in column order and number of attribute
    slots. ``attributes`` lists a record's complete slots by name, then value. Empty fields
    and missing-value tokens become null; a byte order mark is no text. A file whose
    attribute headers don't pair up fails the job, naming the file.
    """
    fields = DELIVERED_FIELDS
    header_of = {column: header for header, column in CATALOG_CSV_HEADERS.items()}
    missing = {"", *tokens}

    def records(name: str, content: str) -> Iterator[dict]:
        lines = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        headers = next(lines, [])
        try:
            slots = attribute_slots(headers)
        except ValueError as error:
            raise ValueError(f"{name}: {error}") from error
        places = {f.name: headers.index(header_of[f.name]) for f in fields if header_of[f.name] in headers}
        for line in filter(None, lines):
            values = [None if v in missing else v for v in line] + [None] * (len(headers) - len(line))
            pairs = sorted((values[n], values[v]) for n, v in slots if values[n] is not None and values[v] is not None)
            yield {column: values[place] for column, place in places.items()} | {
                "attributes": [{"name": n, "value": v} for n, v in pairs]}

    types = ", ".join(f"{f.name} string" for f in fields) + \
        ", attributes array<struct<name:string,value:string>>, blog_id long, delivered_at timestamp"
    schema = pa.schema([*[(f.name, pa.string()) for f in fields],
                        ("attributes", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
                        ("blog_id", pa.int64()), ("delivered_at", pa.timestamp("us", "UTC"))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for row in batch.to_pylist():
                origin = {"blog_id": row["blog_id"], "delivered_at": row["delivered_at"]}
                found = [record | origin for record in records(row["file_name"], row["content"] or "")]
                yield pa.RecordBatch.from_pylist(found, schema)

    return files.select("file_name", "blog_id", "delivered_at", "content").mapInArrow(parse, types)


def write_catalog_csv(df: DataFrame, folder: str) -> None:
    """Write catalog lines as export CSV part files with the export's headers."""
    write_csv_folder(with_headers(df.select(*CATALOG_SCHEMA.fieldNames()), catalog_csv_headers()), folder)
