"""Near-duplicate texts by SimHash.

A fingerprint's bits are cut into segments, and the number of bits set in each makes a point in a
grid. Two fingerprints that differ in d bits lie at most d steps apart there (Manhattan distance),
so only near points need the exact comparison. Points up to two steps apart always share a cell
that is at most one step from each: every distinct fingerprint is entered in its own cell and those
one step away, and cells are joined by equality.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturecast.llm.arrow import map_slices
from fixturecast.llm.components import component_roots
from fixturecast.llm.stored import stored

MOST_BITS = 2  # what cells one step around each point can find
SEGMENTS, SEGMENT_BITS = 16, 4
# Fingerprints in a cell up to which they are compared pair by pair. In fuller cells they are tied
# through common one-bit neighbours, which finds the same groups and grows with their number only.
FULL_CELL = 32


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text over runs of so many words; 0 without words."""
    parts = text.lower().split()  # on bytes: ASCII letters and white space only
    if not parts:
        return 0
    runs = map(b" ".join, zip(*(parts[n:] for n in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(part: pa.RecordBatch, words: int) -> pa.RecordBatch:
    texts = part.column(1).to_pylist()
    prints = pa.array([fingerprint(text or b"", words) for text in texts], pa.int64())
    return pa.RecordBatch.from_arrays([part.column(0), prints], ["id", "fingerprint"])


def fingerprints(texts: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, fingerprint) for each text; a null text counts as an empty one."""
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, partial(_fingerprints, words=words), f"id {kind}, fingerprint long")


def _cell(print_: Column) -> Column:
    """The number of a fingerprint's cell: four bits for each segment, with its count and one more."""
    ones = F.lit(int("1" * 16, 16))
    bits = [F.shiftrightunsigned(print_, n).bitwiseAND(ones) for n in range(SEGMENT_BITS)]
    return reduce(add, bits, ones)


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fingerprint``) that differ in at most
    ``most_bits`` bits. Between any two such there is a link or, in full cells, a chain of them."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    # Counts one less or more in one segment; those below 0 or above SEGMENT_BITS are no cells.
    steps = F.array(F.lit(0).cast("long"), *(F.lit(sign * (1 << 4 * n)).cast("long") for n in range(SEGMENTS) for sign in (1, -1)))
    moved = prints.select("fingerprint", _cell(F.col("fingerprint")).alias("own"), F.posexplode(steps).alias("n", "step"))
    count = F.expr("shiftrightunsigned(own + step, 4 * ((n - 1) div 2)) & 15")
    cells = moved.where((F.col("n") == 0) | count.between(1, SEGMENT_BITS + 1)).select("fingerprint", (F.col("own") + F.col("step")).alias("cell"))
    size = F.count("*").over(Window.partitionBy("cell"))
    shared = stored(cells.withColumn("size", size).where("size > 1"), "cells")
    compared = (
        shared.where(F.col("size") <= FULL_CELL)
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("near"))
        .select(F.explode("near").alias("a"), "near")
        .select("a", F.explode(F.filter("near", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= most_bits))).alias("b"))
    )
    # Fingerprints that differ in one or two bits both differ from some number in at most one.
    # Those around one number are few (65), and any two of them differ in at most two bits.
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << n).cast("long") for n in range(63)), F.lit(-(1 << 63)))
    crowded = shared.where(F.col("size") > FULL_CELL).select("fingerprint").distinct()
    around_one = (
        crowded.select("fingerprint", F.explode(flips).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("number"))
        .groupBy("number")
        .agg(F.collect_list("fingerprint").alias("near"))
        .where(F.size("near") > 1)
    )
    if most_bits == MOST_BITS:
        tied = around_one.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    else:  # only the number itself is that near to the others
        tied = around_one.where(F.array_contains("near", F.col("number"))).select(F.col("number").alias("a"), F.explode("near").alias("b"))
    tied = tied.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return compared.unionByName(tied.where("a <> b")).distinct()


def near_duplicates(
    texts: DataFrame, words: int = 3, most_bits: int = MOST_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups texts whose fingerprints are linked, directly or through others.

    Returns one row (id, fingerprint, component_id) for each text; ``component_id`` is the least id
    of its group, its own included. Null and empty texts have fingerprint 0 and are linked like
    others. Repeated rows and ids stay; a null id never names a group with other ids, and a group
    of null ids alone has a null ``component_id``. Other columns are ignored. No rows give no rows.
    """
    prints = stored(fingerprints(texts, words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = component_roots(near_links(distinct, most_bits))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    named = members.join(distinct.withColumnRenamed("fingerprint", "node"), "node")
    groups = named.groupBy("root").agg(F.min("first").alias("least"))
    linked = members.join(groups, "root").select(F.col("node").alias("fingerprint"), "least")
    names = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    texts: DataFrame, words: int = 3, most_bits: int = MOST_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row of each group of ``near_duplicates``, the one with the least id, with all its columns.

    Of rows that share that id and fingerprint one stays. Rows without an id stay only where no row
    of their group has one, one for each fingerprint.
    """
    groups = near_duplicates(texts, words, most_bits, id_column, text_column)
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    least = groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
    print_, key = (_free_name(texts, name) for name in ("fingerprint", "key"))
    as_key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    stay = (
        least.groupBy("component_id", nameless)
        .agg(F.min("fingerprint").alias(print_), F.first(as_key).alias(key))
        .select(key, print_)
    )
    place = texts.columns.index(text_column)

    def add_print(part: pa.RecordBatch) -> pa.RecordBatch:
        values = part.column(place).cast(pa.binary()).to_pylist()
        prints = pa.array([fingerprint(text or b"", words) for text in values], pa.int64())
        return pa.RecordBatch.from_arrays([*part.columns, prints], [*part.schema.names, print_])

    marked = map_slices(texts, add_print, T.StructType([*texts.schema.fields, T.StructField(print_, T.LongType())]))
    kept = marked.withColumn(key, as_key).join(stay, [key, print_], "left_semi").dropDuplicates([key, print_])
    return kept.select(*texts.columns)


def _free_name(rows: DataFrame, name: str) -> str:
    while name.lower() in (column.lower() for column in rows.columns):
        name += "_"
    return name
