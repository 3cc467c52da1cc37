"""Exact deduplication with an extendible hash index, using only DataFrame functions.

The leading bits of a text's hash select a directory slot, which points to a bucket covering a
range of hashes. Each bucket is assigned to one partition (its ``owner``), whose task compares the
texts byte by byte, resolves hash collisions by chaining, and writes its entries to shared storage.

Duplicates have the same hash and cannot be split by more bits, so a bucket that they overflow is
salted across several partitions, and only the per-partition aggregates are merged.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm.workspace import Workspace, persist_result

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Buckets that still
# overflow at that depth are spread over more partitions.
MAX_DEPTH = 20

_ENTRY_KEY_COLUMNS = ["owner", "hash", "link"]


def mark_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 64 << 20,
    hash_bits: int = 64,
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared byte by byte, with null treated as empty. Among duplicates, the row with the
    largest key is kept; null keys rank lowest. Rows with the same key and text are all counted and
    get the same result. Empty input returns an empty DataFrame.

    ``bucket_bytes`` is the approximate maximum text size per partition. Lowering ``hash_bits``
    lengthens the collision chains. Neither affects the result.
    """
    marked_df = _probe(docs, key, text, bucket_bytes, hash_bits)
    result_cols = {"keep_id", "group_size", "kept"}
    input_cols = [
        F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in result_cols
    ]
    return marked_df.select(*input_cols, "keep_id", "group_size", "kept")


def drop_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 64 << 20,
    hash_bits: int = 64,
) -> DataFrame:
    """Return exactly one row per distinct text, from those :func:`mark_duplicates` keeps."""
    marked_df = _probe(docs, key, text, bucket_bytes, hash_bits)
    return marked_df.filter("kept").dropDuplicates(_ENTRY_KEY_COLUMNS).select("row.*")


@dataclass(frozen=True)
class HashDirectory:
    """Maps each used ``slot`` of ``depth`` bits to its bucket's ``first_owner`` and ``owners``."""

    depth: int
    owners: int
    slots: DataFrame

    def route(self, df: DataFrame) -> DataFrame:
        """Add each row's partition id (``owner``) and whether its bucket is salted (``shares``)."""
        routed_df = df.withColumn("slot", _leading_bits("hash", self.depth)).join(
            F.broadcast(self.slots), "slot"
        )
        owner = F.col("first_owner") + F.pmod(F.xxhash64("key"), F.col("owners"))
        return routed_df.select(
            *df.columns,
            owner.cast("int").alias("owner"),
            (F.col("owners") > 1).alias("shares"),
        )


def build_directory(df: DataFrame, bucket_bytes: int) -> HashDirectory:
    """Build the hash directory by repeatedly splitting overflowing buckets on the next bit."""
    with Workspace() as workspace:
        cell_loads = workspace.store(
            df.groupBy(_leading_bits("hash", MAX_DEPTH).alias("cell")).agg(
                F.sum(F.octet_length("text") + 32).alias("load")
            )
        )
        total_bytes = cell_loads.agg(F.sum("load")).first()[0] or 1
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        capacity = min(bucket_bytes, math.ceil(2 * total_bytes / shuffle_partitions))
        buckets = workspace.store(_split_buckets(cell_loads, total_bytes, capacity))
        depth, num_partitions = buckets.agg(F.max("depth"), F.sum("owners")).first()

        # A bucket of local depth d is referenced by 2 ** (depth - d) adjacent slots.
        num_slots = F.expr(f"shiftleft(1L, {depth or 0} - depth)")
        first_slot = F.col("prefix") * num_slots
        partition_offset = F.sum("owners").over(Window.orderBy(first_slot)) - F.col(
            "owners"
        )
        slots = buckets.withColumn("first_owner", partition_offset).select(
            F.explode(F.sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
            "depth",
            "first_owner",
            "owners",
        )
        return HashDirectory(depth or 0, num_partitions or 1, persist_result(slots))


def _split_buckets(cell_loads: DataFrame, total_bytes: int, capacity: int) -> DataFrame:
    """Return the leaf buckets (depth, prefix, owners) after splitting all overflowing ones.

    Loads for all depths are aggregated at once, so directory doubling needs no extra pass. The
    overflow check excludes a bucket's largest cell, since splitting cannot redistribute it.
    """
    depth_limit = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 2)
    nodes = (
        cell_loads.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(depth_limit)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)").alias("prefix")
        )
        .agg(F.sum("load").alias("load"), F.max("load").alias("heaviest"))
    )
    needs_split = (F.col("load") - F.col("heaviest") > capacity) & (
        F.col("depth") < depth_limit
    )
    children = nodes.filter(needs_split).select(
        (F.col("depth") + 1).alias("depth"),
        F.explode(F.array(2 * F.col("prefix"), 2 * F.col("prefix") + 1)).alias(
            "prefix"
        ),
        F.lit(True).alias("split_off"),
    )
    return (
        nodes.filter(~needs_split)
        .join(children, ["depth", "prefix"], "left")
        .filter(F.col("split_off") | (F.col("depth") == 0))
        .select(
            "depth", "prefix", F.ceil(F.col("load") / (1.5 * capacity)).alias("owners")
        )
    )


def build_entries(routed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Build one index entry per partition and distinct text, with its chain position (``link``).

    Only entries after the first in a collision chain store their text: a row that matches none of
    them belongs to the first.
    """
    partial_aggs = (
        routed_df.select("owner", "shares", "hash", "text", "key")
        .repartitionById(num_partitions, "owner")
        .groupBy("owner", "shares", "hash", "text")
        .agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
    )

    def build_chains(df: DataFrame, *partition_cols: str) -> DataFrame:
        chain_window = Window.partitionBy(*partition_cols).orderBy("text")
        same_text_window = chain_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        chain_position = F.dense_rank().over(chain_window)
        return df.select(
            "owner",
            "hash",
            chain_position.alias("link"),
            F.when(chain_position > 1, F.col("text")).alias("text"),
            F.max("keep_id").over(same_text_window).alias("keep_id"),
            F.sum("group_size").over(same_text_window).alias("group_size"),
        )

    unsalted = partial_aggs.filter(~F.col("shares"))
    salted = partial_aggs.filter("shares")
    return build_chains(unsalted, "owner", "hash").unionByName(
        build_chains(salted, "hash")
    )


def _probe(
    docs: DataFrame, key: str, text: str, bucket_bytes: int, hash_bits: int
) -> DataFrame:
    """Build the hash index and join each ``row`` to its index entry."""
    if not 1 <= hash_bits <= 64 or bucket_bytes < 1:
        raise ValueError("hash_bits must be from 1 to 64 and bucket_bytes positive")
    text_bytes = F.coalesce(column(text), F.lit("")).cast("binary")
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        column(key).alias("key"),
        text_bytes.alias("text"),
        F.shiftleft(F.xxhash64(text_bytes), 64 - hash_bits).alias("hash"),
    )
    directory = build_directory(hashed_df, bucket_bytes)
    routed_df = directory.route(hashed_df)
    entries = persist_result(build_entries(routed_df, directory.owners))
    # Persist collisions separately so Spark knows their size and broadcasts them only if small.
    collisions = persist_result(
        entries.filter("link > 1").select(*_ENTRY_KEY_COLUMNS, "text")
    )
    return (
        routed_df.join(collisions, ["owner", "hash", "text"], "left")
        .select(
            "row", "key", "owner", "hash", F.coalesce("link", F.lit(1)).alias("link")
        )
        .join(entries.drop("text"), _ENTRY_KEY_COLUMNS)
        .withColumn("kept", F.col("key").eqNullSafe(F.col("keep_id")))
    )


def _leading_bits(col_name: str, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(col_name, 1), 63 - num_bits)
