"""Count the tokens of each document in flat token files that have no index.

A token file is a plain run of fixed-width token ids in which one id ends each document. Blocks of a file
are searched in parallel. A document may begin in any earlier block, so each block needs the last separator
before it: a running maximum over the blocks of a file, which have one row each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading by the path that Spark lists it under, in which no character is escaped."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    # Spark's names for an object store, s3a and s3n, are s3 to Arrow.
    system, name = fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + quote(rest, safe="/:@"))
    return system.open_input_file(name)


def find_ends(tokens: np.ndarray, separator: int, first: int, last: bool) -> np.ndarray:
    """Positions in the file at which documents end. ``first`` is the block's place in the file.

    Tokens after the last separator of a file are a document that ends with the file.
    """
    ends = np.flatnonzero(tokens == separator) + first
    if last and len(tokens) and tokens[-1] != separator:
        ends = np.append(ends, first + len(tokens))
    return ends


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = 1 << 21) -> DataFrame:
    """One row per document in the token files below ``path``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``first_token`` and ``n_tokens``, without
    the separator. Ids are little-endian and ``width`` bytes long. Two separators in a row enclose an empty document;
    an empty file has none. A file whose size isn't a multiple of ``width`` raises an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file"), "length")
    step = block_tokens * width
    blocks = files.where("length > 0").select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} doesn't hold whole tokens of {width} bytes")
                with open_file(row["file"]) as file:
                    tokens = np.frombuffer(file.read_at(min(step, row["length"] - row["start"]), row["start"]), f"<u{width}")
                ends = find_ends(tokens, separator, row["start"] // width, row["start"] + step >= row["length"])
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "start": row["start"], "ends": ends}], schema=out)

    out = pa.schema([("file", pa.string()), ("start", pa.int64()), ("ends", pa.list_(pa.int64()))])
    found = stored(blocks.repartition("file", "start").mapInArrow(run, "file string, start long, ends array<long>"), "ends")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    seams = found.select("file", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    ends = F.concat(F.array("previous"), "ends")
    documents = F.transform("ends", lambda end, i: F.struct(
        (F.col("documents") + i).alias("document"), (F.get("all", i) + 1).alias("first_token"), (end - F.get("all", i) - 1).alias("n_tokens")))
    return (found.join(seams, ["file", "start"]).withColumn("all", ends)
            .select("file", F.explode(documents).alias("d")).select("file", "d.*"))
