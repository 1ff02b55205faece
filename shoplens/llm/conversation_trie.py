"""A prefix tree of conversations: which openings are shared, by whom, and how much text sharing them would save.

Turns are compared by digest. A conversation is first cut into blocks of a
fixed number of turns, and conversations are grouped by the digest of
everything up to the end of a block. Where all conversations that reach a
block go through it alike, its turns are handled as one segment; only where
they part inside a block does each turn become a segment of its own.

Sums over subtrees need no walk through the tree. Every node is owned by the
smallest conversation that passes through it, so a conversation owns one
unbroken run of nodes at its end. A node's subtree then consists of the runs of
all its conversations, less what its owner's run holds above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.storage import ensure_checkpoint_dir

BLOCK_TURNS = 4
# Ids of conversations that end at one node are joined in runs of this many neighbouring numbers.
IDS_AT_ONCE = 500
# Turns that share a number and a role are put in order by this many characters of their texts, then by digest.
TIE_CHARS = 32

_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _pair(first: Column, second: Column) -> Column:
    """A 128-bit key, as two independent 64-bit digests."""
    return F.struct(first.alias("a"), second.alias("b"))


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), the size of the text and two digests of (depth, role, text); texts stay behind."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "start", "a", "b")
    return digests.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", "size", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Runs of BLOCK_TURNS turns, with the key of all turns before the run (``parent``) and up to its end (``key``)."""
    path = Window.partitionBy("conv_id").orderBy("block")
    runs = turns.groupBy("conv_id", F.expr(f"(depth - 1) DIV {BLOCK_TURNS}").alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
        F.sort_array(F.collect_list(F.struct("depth", "size", "a", "b"))).alias("turns"))
    a, b = F.bit_xor("a").over(path), F.bit_xor("b").over(path)
    return runs.select(
        "conv_id", "block", "turns", _pair(a, b).alias("key"), _pair(a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b"))).alias("parent"),
        F.lead("block").over(path).isNull().alias("last"))


def _segments(blocks: DataFrame) -> DataFrame:
    """Runs of turns that all conversations reaching them share: whole blocks, or single turns where they part.

    Columns: conv_id, key, parent, depth of the first turn, sizes of all turns, and whether the conversation ends here.
    """
    # The first turns nearly always differ, so first blocks are split without asking.
    later = blocks.where("block > 0")
    parted = later.groupBy("parent").agg((F.min("key") != F.max("key")).alias("parted")).where("parted")
    marked = blocks.where("block = 0").withColumn("parted", F.lit(True)).unionByName(
        later.join(parted, "parent", "left").select(*blocks.columns, F.coalesce("parted", F.lit(False)).alias("parted")))
    n = F.size("turns")
    cuts = F.when(F.col("parted"), F.transform(F.sequence(F.lit(1), n), lambda k: F.struct(k.alias("first"), k.alias("last"))))
    pieces = marked.withColumn("piece", F.explode(F.coalesce(
        cuts, F.array(F.struct(F.lit(1).alias("first"), n.alias("last"))))))

    def key_after(n_turns: Column) -> Column:
        def half(name: str) -> Column:
            return F.aggregate(F.slice("turns", F.lit(1), n_turns), F.col(f"parent.{name}"),
                               lambda key, turn: key.bitwiseXOR(turn[name]))
        return _pair(half("a"), half("b"))

    first, last = F.col("piece.first"), F.col("piece.last")
    own = F.slice("turns", first, last - first + 1)
    return pieces.select("conv_id", key_after(last).alias("key"), key_after(first - 1).alias("parent"),
                         own[0]["depth"].alias("depth"), own["size"].alias("sizes"),
                         (F.col("last") & (last == n)).alias("ends"))


def _ends_digests(segments: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ascending ids, joined by commas.

    Ids are joined in short runs first, wherever they lie; the digest of a node
    where very many end then reads these runs one after another.
    """
    start = (F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_AT_ONCE))).alias("start")
    runs = segments.where("ends").groupBy("key", start).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digest_batch(found)
        if node:
            yield _digest_batch([(*node, digest.hexdigest())])

    ordered = runs.select("key.a", "key.b", "ids", "start").repartition("a", "b").sortWithinPartitions("a", "b", "start")
    return ordered.mapInArrow(run, "a long, b long, ends_sha256 string").select(
        _pair(F.col("a"), F.col("b")).alias("key"), "ends_sha256")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening: each sequence of first turns (role and text), and the root without any.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    ``conversations`` may name all conversations by conv_id, so that those
    without turns count too. Turns are ordered by number, null first, then by
    role and text; a null role or text counts as empty, a repeated row is a
    turn of its own, and rows without conv_id belong to no conversation.
    Without any conversation there is no row.

    Columns: ``conv_id`` (the smallest conversation with this opening),
    ``depth`` (its turns), ``parent_conv_id`` (conv_id of the opening that is a
    turn shorter), ``n_convs``, ``n_children`` (openings a turn longer),
    ``n_leaves`` (childless ones at or below this node), ``saved_tokens`` (bytes
    of last turns at or below this node that need no second copy) and
    ``ends_sha256`` (digest of the conversations that consist of just these turns).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    segments = _segments(_blocks(_numbered_turns(turns)).checkpoint())
    root = _pair(F.lit(0).cast("long"), F.lit(0).cast("long"))
    opened = segments.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        opened = listed.join(opened, "conv_id", "left").select("conv_id", F.coalesce("ends", F.lit(True)).alias("ends"))
    at_root = opened.select("conv_id", root.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
                            F.lit(0).alias("depth"), F.array(F.lit(0).cast("long")).alias("sizes"), "ends")
    segments = segments.unionByName(at_root).checkpoint()

    groups = segments.groupBy("key").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.first("parent").alias("parent"),
        F.first("depth").alias("depth"), F.first("sizes").alias("sizes")).checkpoint()
    children = groups.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(
        F.count(F.lit(1)).alias("children"))
    shared = (F.col("n_convs") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    above = Window.partitionBy("owner").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = groups.join(children, "key", "left").withColumn("shared", shared).withColumn(
        "above", F.coalesce(F.sum("shared").over(above), F.lit(0)))

    runs = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.sum("shared").alias("shared"), F.count_if(F.col("children").isNull()).alias("leaves"))
    below = segments.select("key", "conv_id").join(runs, "conv_id").groupBy("key").agg(
        F.sum("shared").alias("below"), F.sum("leaves").alias("n_leaves"))
    parents = groups.select(F.col("key").alias("parent"), F.col("owner").alias("parent_owner"))
    whole = nodes.join(below, "key").join(_ends_digests(segments), "key", "left").join(parents, "parent", "left")

    turn = whole.select("*", F.posexplode("sizes").alias("k", "size"))
    at_end = F.col("k") == F.size("sizes") - 1
    before = F.aggregate(F.slice("sizes", F.lit(1), F.col("k")), F.lit(0).cast("long"), lambda total, size: total + size)
    return turn.select(
        F.col("owner").alias("conv_id"), (F.col("depth") + F.col("k")).cast("long").alias("depth"),
        F.when(F.col("k") == 0, F.col("parent_owner")).otherwise(F.col("owner")).alias("parent_conv_id"), "n_convs",
        F.when(at_end, F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") - F.col("above") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
        F.when(at_end, F.coalesce("ends_sha256", F.lit(_NO_ENDS))).otherwise(_NO_ENDS).alias("ends_sha256"))
