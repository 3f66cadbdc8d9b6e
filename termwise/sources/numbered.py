"""A folder of numbered records, each written whole and by one writer only.

Record n + 1 is prepared in a file of its own and then put in its place by a step that fails if the place is taken: a
rename on a cluster file system, a hard link on a local disk. Two writers at once so never share a number, a reader never
sees half a record, and the highest number is what counts now. It keeps id ranges apart and tells which model is in use.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_record(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """Number and content of the newest record; 0 and nothing if there is none."""
    jvm, fs = _file_system(spark, folder)
    place = jvm.org.apache.hadoop.fs.Path(folder)
    numbers = [int(n) for s in fs.listStatus(place) if (n := s.getPath().getName()).isdigit()] if fs.exists(place) else []
    return (max(numbers), read_record(spark, folder, max(numbers))) if numbers else (0, None)


def read_record(spark: SparkSession, folder: str, number: int) -> dict:
    return json.loads(spark.read.text(f"{folder}/{number:012d}", wholetext=True).first()[0])


def _place(spark: SparkSession, folder: str, number: int, content: dict) -> bool:
    """Write record ``number``; False if another writer has it."""
    jvm, fs = _file_system(spark, folder)
    at = jvm.org.apache.hadoop.fs.Path
    prepared, target = at(f"{folder}/_new-{uuid.uuid4().hex}"), at(f"{folder}/{number:012d}")
    out = fs.create(prepared, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if fs.getScheme() == "file":  # a local rename would replace an existing record
        local = [unquote(urlparse(fs.makeQualified(p).toString()).path) for p in (prepared, target)]
        try:
            os.link(*local)
            placed = True
        except FileExistsError:
            placed = False
        fs.delete(prepared, False)
        return placed
    placed = not fs.exists(target) and fs.rename(prepared, target)
    if not placed:
        fs.delete(prepared, False)
    return placed


def add_record(spark: SparkSession, folder: str, content: Callable[[dict | None], dict]) -> tuple[int, dict]:
    """Add the next record, made by ``content`` from the newest one; made anew if another writer was faster."""
    while True:
        number, newest = latest_record(spark, folder)
        made = content(newest)
        if _place(spark, folder, number + 1, made):
            return number + 1, made
