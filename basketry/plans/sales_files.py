"""Loading the sales extracts from the CSV files they arrive as.

A file comes as one text value. Fields may hold line breaks, so a file can't be
cut into lines before it is read; each is parsed whole by Python's CSV reader in
a task, and Spark does the rest.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage, output_root
from basketry.sources import sinks
from basketry.sources.readers import read_table

RECORDS_PER_BATCH = 10_000

# Columns of the loaded table and the header names they go by in the files.
NAMES = {
    "user_id": ["user_id"],
    "order_id": ["order_id"],
    "gender": ["gender"],
    "age": ["age"],
    "product_id": ["pid"],
    "product_name": ["product_name", "product"],
    "quantity": ["sale_order_pay_quantity", "quantity"],
    "price": ["sale_order_gmv", "price"],
}
_DATE_PARTS = ["order_date", "year", "month", "day"]
_WANTED = sorted({name for names in NAMES.values() for name in names} | set(_DATE_PARTS))
_ROW = pa.struct([(name, pa.string()) for name in _WANTED])
_SCHEMA = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("row", _ROW), ("broken", pa.list_(pa.string()))])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of whole files: as ``row`` by header name, or as ``broken`` fields if their number is wrong."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for name, content in zip(batch.column("file_name"), batch.column("content"), strict=True):
            # Unquoted empty fields are read as None and quoted ones as ''.
            records = csv.reader(io.StringIO(content.as_py() or "", newline=""), quoting=csv.QUOTE_NOTNULL)
            header = next(records, [])
            places = {column: header.index(column) for column in _WANTED if column in header}
            out = []
            for number, fields in enumerate(records, 1):
                whole = len(fields) == len(header)
                row = {column: fields[at] for column, at in places.items()} if whole else None
                out.append({"file_name": name.as_py(), "record_no": number, "row": row, "broken": None if whole else fields})
                if len(out) == RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(out, _SCHEMA)
                    out = []
            yield pa.RecordBatch.from_pylist(out, _SCHEMA)


def parse_files(files: DataFrame) -> DataFrame:
    """One row per record of each file (``file_name``, ``content``)."""
    row = ", ".join(f"{name}: string" for name in _WANTED)
    schema = f"file_name string, record_no bigint, row struct<{row}>, broken array<string>"
    return files.select("file_name", "content").mapInArrow(_parse, schema)


def _order_date() -> Column:
    parts = F.concat_ws("-", "row.year", "row.month", "row.day")
    return F.coalesce(F.try_to_date("row.order_date", "M/d/yy"), F.try_to_date(parts, "y-M-d"))


def loaded(records: DataFrame) -> DataFrame:
    """The whole records in one shape, whichever extract they come from; values stay text as delivered."""
    columns = {name: F.coalesce(*[F.col(f"row.{n}") for n in names]).alias(name) for name, names in NAMES.items()}
    order = ["user_id", "order_date", "order_id", "gender", "age", "product_id", "product_name", "quantity", "price"]
    return records.where("broken IS NULL").select("file_name", *[columns.get(c, _order_date().alias(c)) for c in order])


def sales_files_load(
    spark: SparkSession, data_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Job: load the delivered CSV files into one table and set broken records aside; a rerun replaces both."""
    table = table_path or f"{output_root(spark)}/sales_files_loaded"
    quarantine = quarantine_path or f"{output_root(spark)}/sales_files_rejects"
    records = cut_lineage(parse_files(read_table(spark, data_dir, "sales_files")), "sales-records")
    broken = records.where("broken IS NOT NULL").select("file_name", "record_no", F.col("broken").alias("fields"))
    sinks.write_table(broken, quarantine)
    sinks.write_table(loaded(records), table)
    return spark.read.parquet(table)
