"""Input fingerprints that prevent a batch label from being reused for different data.

A resumed job skips batches whose labels it has already processed. New rows under such a label would
be silently lost; recording the input fingerprints makes the job fail instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

from wayledger.operators.id_sets import block_and_bit
from wayledger.operators.reshape import union_all
from wayledger.sources.files import FileSystem


class ChangedInputError(ValueError):
    """Raised when a previously started batch is rerun with different input."""


class Fingerprint(NamedTuple):
    """A table's row count, its order-independent digest, and whether it has duplicate ids."""

    rows: int = 0
    digest: str = "empty"
    repeats_ids: bool = False


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. xxhash64 skips nulls, so each column's null flag is hashed too."""
    hash_args = (f"`{name}`, `{name}` IS NULL" for name in sorted(df.columns))
    return expr(f"xxhash64({', '.join(hash_args)})")


def fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, Fingerprint]:
    """Compute table fingerprints in one pass. Each table's first column must be an integer id."""
    hashed_df = union_all(
        df.select(
            lit(index).alias("table"),
            *block_and_bit(df.columns[0]),
            row_hash(df).alias("hash"),
        )
        for index, df in enumerate(tables.values())
    )
    # Pairs of identical rows cancel out under XOR, so also sum the high bits, which can't overflow.
    blocks_df = hashed_df.groupBy("table", "block").agg(
        count("*").alias("rows"),
        bit_xor("hash").alias("hash"),
        F.sum(shiftright("hash", 44)).alias("sum"),
        (count("bit") > bit_count(bit_or("bit"))).alias("repeats"),
    )
    digest = concat_ws("-", F.sum("rows"), F.hex(bit_xor("hash")), F.hex(F.sum("sum")))
    totals_df = blocks_df.groupBy("table").agg(
        F.sum("rows"), digest, count_if("repeats") > 0
    )
    by_index = {index: Fingerprint(*fields) for index, *fields in totals_df.collect()}
    return {
        name: by_index.get(index, Fingerprint()) for index, name in enumerate(tables)
    }


def file_fingerprint(spark: SparkSession, path: str) -> Fingerprint:
    """Fingerprint a path from file names, sizes and modification times, without reading data."""
    files_df = spark.read.format("binaryFile").load(path)
    hashes = xxhash64("_metadata.file_name", "length", "modificationTime")
    return Fingerprint(
        *files_df.agg(count("*"), F.hex(zeroifnull(bit_xor(hashes)))).first()
    )


def register_input_fingerprints(
    spark: SparkSession, location: str, label: str, inputs: Mapping[str, Fingerprint]
) -> None:
    """Record a batch's input fingerprints under `location`, or fail if the recorded ones differ."""
    fs = FileSystem(spark, location)
    paths = {name: f"{location}/_inputs/{label}/{name}" for name in inputs}
    recorded_digests = {
        name: set(fs.names_descending(f"{paths[name]}/*")) for name in inputs
    }
    if changed := [
        name for name in inputs if recorded_digests[name] - {inputs[name].digest}
    ]:
        raise ChangedInputError(
            f"{label} was begun with other rows of {', '.join(changed)}; new rows need a new label"
        )
    for name in inputs:
        fs.make_folder(f"{paths[name]}/{inputs[name].digest}")
