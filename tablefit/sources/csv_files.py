"""CSV files of any size, read in parallel although quoted fields may hold line breaks.

Spark splits large files between line feeds, so a split can begin inside a
quoted field. Whether it does follows from the splits before it: each split
says where it ends if it begins outside, and if it begins inside a quoted
field. These two answers and the records begun are all that is put in order,
one row per split. Records that span several lines are joined afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quoted field up to its closing quote; a doubled quote is one quote.
CLOSED = re.compile(r'"[^"]*+(?:""[^"]*+)*+"')
#: What is left of a quoted field that began on an earlier line, and the rest of that field.
REST_OF_FIELD = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+,?')
WHOLE_FIELDS = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+')
QUOTED = re.compile(r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,]*+))?+')
PLAIN = re.compile(r"[^,]*+")

LINES = ("file string, split long, line long, begins_inside array<boolean>, ends_inside array<boolean>, records array<long>, value string")


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line that begins inside one, or outside."""
    at = 0
    if inside:
        rest = REST_OF_FIELD.match(line)
        if rest is None:
            return True
        at = rest.end()
    at = WHOLE_FIELDS.match(line, at).end()
    return line.startswith('"', at) and CLOSED.match(line, at) is None


def record_fields(record: str) -> list[str]:
    """The fields of one record; a carriage return at its end belongs to the line break, unless a quote is still open."""
    fields, at = [], 0
    while True:
        if record.startswith('"', at):
            found = QUOTED.match(record, at)
            value, tail = found[1].replace('""', '"'), found[2] or ""
        else:
            found = PLAIN.match(record, at)
            value, tail = "", found[0]
        at = found.end() + 1
        if at > len(record):
            return [*fields, value + tail.removesuffix("\r")]
        fields.append(value + tail)


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, and follow both ways in which it can begin (outside, inside a quoted field)."""
    names, current = ["file", "split", "line", "begins_inside", "ends_inside", "records", "value"], None
    for batch in batches:
        rows = []
        for file, split, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, split) != current:
                current, line, ends, records = (file, split), 0, [False, True], [0, 0]
            begins, filled = ends, value not in ("", "\r")
            records = [n + (filled and not inside) for n, inside in zip(records, begins)]
            if '"' in value:
                ends = [ends_inside(value, inside) for inside in begins]
            rows.append((file, split, line, begins, ends, records, value))
            line += 1
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.bool_()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def split_starts(splits: pd.DataFrame) -> pd.DataFrame:
    """How each split of one file begins, and how many records began before it."""
    splits, inside, before, found = splits.sort_values("split"), 0, 0, []
    for ends, records in zip(splits["ends_inside"], splits["records"]):
        found.append((inside, before))
        inside, before = int(ends[inside]), before + int(records[inside])
    return splits[["file", "split"]].assign(inside=[i for i, _ in found], before=[b for _, b in found])


def csv_file_records(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Every record of the CSV files under ``path``: file, record_no (0 for the header) and fields.

    ``file`` is the file's path, or its value of ``key`` where the folder is
    partitioned by that column, one file each. Records end at a line feed,
    optionally after a carriage return, outside quotes; blank ones do not count.
    A quote left open runs to the end of the file.
    """
    file = F.col("_metadata.file_path") if key is None else F.col(key).cast("string")
    text = spark.read.option("lineSep", "\n").text(path).select(file.alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    lines = text.mapInArrow(read_lines, LINES)
    splits = lines.groupBy("file", "split").agg(*[F.max_by(c, "line").alias(c) for c in ("ends_inside", "records")])
    starts = splits.groupBy("file").applyInPandas(split_starts, "file string, split long, inside int, before long")
    # One row for each split of a file, a millionth of the text at most.
    placed = lines.join(F.broadcast(starts), ["file", "split"]).select(
        "file", "split", "line", "value", F.get("begins_inside", "inside").alias("continues"), F.get("ends_inside", "inside").alias("goes_on"),
        (F.col("before") + F.get("records", "inside") - 1).alias("record_no"))
    placed = placed.where(F.col("continues") | ~F.col("value").isin("", "\r"))
    several = placed.where(F.col("continues") | F.col("goes_on")).groupBy("file", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
    joined = several.select("file", "record_no", F.array_join("lines.value", "\n").alias("record"))
    records = placed.where(~F.col("continues") & ~F.col("goes_on")).select("file", "record_no", F.col("value").alias("record")).union(joined)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = pa.array([record_fields(record.as_py()) for record in batch["record"]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["file"], batch["record_no"], fields], ["file", "record_no", "fields"])

    return records.mapInArrow(parse, "file string, record_no long, fields array<string>")


def csv_file_cells(records: DataFrame) -> DataFrame:
    """Cells of all data records: file, record_no (from 1), column_no (from 1), column_name and value.

    Short records give NULL values, fields beyond the header are dropped. Header
    names lose white space, then quotes.
    """
    names = F.transform("fields", lambda name: F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), '^"+|"+$', ""))
    headers = records.where("record_no = 0").select("file", names.alias("names"))
    found = records.where("record_no > 0").join(headers, "file").select("file", "record_no", "fields", F.posexplode("names").alias("at", "column_name"))
    return found.select("file", "record_no", (F.col("at") + 1).alias("column_no"), "column_name", F.get("fields", "at").alias("value"))
