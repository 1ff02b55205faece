"""Near-duplicate classes of documents: sketches, banding and exact verification.

1. Each text becomes its set of distinct word shingles, a key of the whole set
   and a fast similarity sketch cut into bands. Texts with equal sets collapse
   into one representative before anything else, so thousands of exact copies
   cost one row.
2. Representatives that share a band are candidates. Each bucket is turned
   into a star, and the connected stars form clusters: documents of different
   clusters share no band. The bands are made for the wanted similarity: two
   texts exactly at it share none with a chance of at most ``MISS_CHANCE``.
3. Inside a cluster, similarity is computed on the full shingle sets. Members
   are dealt into blocks of bounded size together with a few hub documents.
   Pieces of different blocks that hold the same hub belong together, which
   joins most of a large group in one linear pass. Whatever is not in a large
   cluster's main component is then compared with every block, so no link
   between different components is missed and no task holds a whole group.
4. Links found there join the pieces into components, named by their smallest
   document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.llm.similarity_sketch import band_keys, sketch_sets
from shoplens.llm.words import mix, shingle_sets, split_words
from shoplens.operators.graph import star_forest
from shoplens.plans.storage import ensure_checkpoint_dir

BINS = 240  # a sketch has more for similarities below 5%
MISS_CHANCE = 1e-5
BLOCK_DOCS = 512
HUBS = 8
_COLUMNS_AT_ONCE = 8192


def banding(min_percent: int) -> tuple[int, int]:
    """Bins of a sketch and coordinates per band: the longest bands that keep a similar pair's miss below MISS_CHANCE."""
    if not 1 <= min_percent <= 100:
        raise ValueError(f"min_percent must lie between 1 and 100, not {min_percent}")
    similarity = min_percent / 100
    for rows in range(BINS, 0, -1):
        if (1 - similarity**rows) ** (BINS // rows) <= MISS_CHANCE:
            return BINS, rows
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity)), 1


def _fingerprints(shingle_words: int, min_percent: int):
    bins, rows_per_band = banding(min_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                hashes, text_of = shingle_sets(words, shingle_words)
                sizes = np.bincount(text_of, minlength=words.n_texts)
                total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
                ends = np.cumsum(sizes)
                keys = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
                bands = band_keys(sketch_sets(hashes, text_of, words.n_texts, bins), rows_per_band)
                offsets = np.arange(words.n_texts + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(words.first, words.n_texts),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
                ], ["id", "n_shingles", "set_key", "bands"])

    return run


def _attach_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                hashes, text_of = shingle_sets(words, shingle_words)
                cuts = np.searchsorted(text_of, np.arange(words.n_texts + 1))
                sets = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                part = batch.slice(words.first, words.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["cluster"], part["blocks"], pa.array(sets, pa.binary())],
                    ["id", "cluster", "blocks", "shingles"])

    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share, by products of 0/1 matrices a few columns at a time."""
    n = len(sets)
    shared = np.diag([float(len(s)) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    common = count[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    owner = owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    n_columns = int(column[-1]) + 1 if len(column) else 0
    np.fill_diagonal(shared, 0)
    for low in range(0, n_columns, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + _COLUMNS_AT_ONCE))
        block = np.zeros((n, min(_COLUMNS_AT_ONCE, n_columns - low)), dtype=np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        shared += block @ block.T
    return shared


def linked_pieces(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Numbers the pieces into which links of similar sets join the sets; gives the piece of each set."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    shared = intersections(sets)
    linked = 100 * shared >= min_percent * (sizes[:, None] + sizes[None, :] - shared)
    piece = np.full(len(sets), -1)
    for start in range(len(sets)):
        if piece[start] >= 0:
            continue
        piece[start] = start
        stack = [start]
        while stack:
            near = np.flatnonzero(linked[stack.pop()] & (piece < 0))
            piece[near] = start
            stack += near.tolist()
    return piece


def _read_sets(table: pa.Table, columns: list[str]) -> tuple[list[dict], list[np.ndarray]]:
    """One row and one shingle set for each id of a group."""
    rows = list({r["id"]: r for r in table.select(["id", *columns, "shingles"]).to_pylist()}.values())
    return rows, [np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows]


def _join_block(min_percent: int, schema: pa.Schema):
    """Names each member of a block by the smallest id of its piece, and tells which hubs are in the piece."""

    def run(table: pa.Table) -> pa.Table:
        rows, sets = _read_sets(table.sort_by("own"), ["cluster", "blocks", "own"])
        hub_of = {r["id"]: r["hub"] for r in table.select(["id", "hub"]).to_pylist() if r["hub"] is not None}
        pieces = linked_pieces(sets, min_percent).tolist()
        smallest, hubs = {}, {}
        for row, piece in zip(rows, pieces, strict=True):
            smallest[piece] = min(smallest.get(piece, row["id"]), row["id"])
            hubs[piece] = hubs.get(piece, 0) | (1 << hub_of[row["id"]] if row["id"] in hub_of else 0)
        return pa.Table.from_pylist([
            {"id": r["id"], "cluster": r["cluster"], "blocks": r["blocks"], "piece": smallest[p], "hubs": hubs[p]}
            for r, p in zip(rows, pieces, strict=True) if r["own"]], schema)

    return run


def _join_labels(min_percent: int, schema: pa.Schema):
    """Links the labels of a group's documents that similar sets join."""

    def run(table: pa.Table) -> pa.Table:
        rows, sets = _read_sets(table, ["label"])
        labels: dict[int, set] = {}
        for row, piece in zip(rows, linked_pieces(sets, min_percent).tolist(), strict=True):
            labels.setdefault(piece, set()).add(row["label"])
        return pa.Table.from_pylist([{"src": label, "dst": min(found)} for found in labels.values()
                                     for label in found if label != min(found)], schema)

    return run


def _candidate_clusters(prints: DataFrame) -> DataFrame:
    """(id, cluster, blocks) of every representative that shares a band with another one."""
    distinct = prints.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = distinct.select("id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A document's hubs (one a band at most) are linked to the smallest of them: fewer edges than one for every band.
    near = members.join(hubs, "band").groupBy("id").agg(F.collect_set("hub").alias("hubs")).select(
        F.explode(F.array_union("hubs", F.array("id"))).alias("src"), F.array_min("hubs").alias("dst"))
    stars = star_forest(near)
    sizes = stars.groupBy("lo").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK_DOCS).cast("int").alias("blocks"))
    return stars.join(sizes, "lo").select(F.col("hi").alias("id"), F.col("lo").alias("cluster"), "blocks").unionByName(
        sizes.select(F.col("lo").alias("id"), F.col("lo").alias("cluster"), "blocks"))


def _group(rows: DataFrame, *columns: str) -> GroupedData:
    """Groups by the columns as one key: rows that a join has dealt out by the first would otherwise stay together."""
    return rows.groupBy(F.struct(*columns).alias("group"))


def _block(n_blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("id"), F.col(n_blocks)).cast("int")


def _numbers(count: str) -> F.Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _for_each_block(clusters: DataFrame, *columns: str) -> DataFrame:
    """What is known of a cluster once for each of its blocks, so that no join deals a large cluster to one task."""
    return clusters.select("cluster", F.explode(_numbers("blocks")).alias("block"), *columns).select(
        F.struct("cluster", "block").alias("place"), *columns)


def _join_blocks(sets: DataFrame, min_percent: int, id_type: T.DataType) -> DataFrame:
    """(id, cluster, blocks, place, label, left_over): documents with one label are in one component.

    Every block of a large cluster also holds the cluster's hubs. Pieces of
    different blocks with a hub in common belong together; those around the
    hubs of most documents are the main component. What is left over may have
    links to other blocks.
    """
    large = sets.where("blocks > 1")
    picks = F.array(*[F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(HUBS)])
    hubs = large.groupBy("cluster").agg(picks.alias("ids")).select(F.posexplode(F.array_distinct("ids")).alias("hub", "id"))
    placed = sets.select("id", "cluster", "blocks", "shingles", _block("blocks").alias("block"), F.lit(None).cast("int").alias("hub"),
                         F.lit(True).alias("own")).unionByName(
        large.join(hubs, "id").select("id", "cluster", "blocks", "shingles", F.explode(_numbers("blocks")).alias("block"), "hub",
                                      F.lit(False).alias("own")))
    schema = T.StructType([T.StructField("id", id_type), T.StructField("cluster", id_type), T.StructField("blocks", T.IntegerType()),
                           T.StructField("piece", id_type), T.StructField("hubs", T.LongType())])
    pieces = _group(placed, "cluster", "block").applyInArrow(_join_block(min_percent, to_arrow_schema(schema)), schema).checkpoint()

    # At most one row for each set of hubs.
    around = pieces.where("blocks > 1 AND hubs > 0").groupBy("cluster", "blocks", "hubs").agg(
        F.count(F.lit(1)).alias("n"), F.min("piece").alias("smallest"))
    main = around.groupBy("cluster", "blocks").agg(
        F.max_by("hubs", F.struct("n", "hubs")).alias("most"), F.collect_list(F.struct("hubs", "smallest")).alias("found"))
    grown = F.aggregate(F.sequence(F.lit(1), F.lit(HUBS)), F.col("most"), lambda known, _: F.aggregate(
        "found", known, lambda a, f: F.when(a.bitwiseAND(f["hubs"]) != 0, a.bitwiseOR(f["hubs"])).otherwise(a)))
    main = main.withColumn("main", grown).withColumn("label", F.array_min(F.transform(
        F.filter("found", lambda f: f["hubs"].bitwiseAND(F.col("main")) != 0), lambda f: f["smallest"])))
    in_main = F.coalesce(F.col("hubs").bitwiseAND(F.col("main")) != 0, F.lit(False))
    return pieces.withColumn("place", F.struct("cluster", _block("blocks").alias("block"))).join(
        _for_each_block(main, "main", "label"), "place", "left").select(
        "id", "cluster", "blocks", "place", F.when(in_main, F.col("label")).otherwise(F.col("piece")).alias("label"),
        ((F.col("blocks") > 1) & ~in_main).alias("left_over"))


def _links_of_rest(sets: DataFrame, joined: DataFrame, min_percent: int, id_type: T.DataType) -> DataFrame:
    """Links between labels, from comparing what is left over of large clusters with every block."""
    rest = joined.where("left_over").groupBy("cluster", "blocks").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("rest_blocks"))
    known = joined.where("blocks > 1").join(_for_each_block(rest, "rest_blocks"), "place").select(
        "id", "place", "label", "left_over", "rest_blocks")
    pairs = F.transform(_numbers("rest_blocks"), lambda k: F.struct(k.alias("rest_block"), F.col("place.block").alias("block")))
    own_pairs = F.transform(_numbers("blocks"), lambda k: F.struct(_block("rest_blocks").alias("rest_block"), k.alias("block")))
    compared = sets.where("blocks > 1").join(known, "id").select("id", "cluster", "label", "shingles", F.explode(
        F.when(F.col("left_over"), F.array_union(pairs, own_pairs)).otherwise(pairs)).alias("pair"))
    schema = T.StructType([T.StructField("src", id_type), T.StructField("dst", id_type)])
    return _group(compared, "cluster", "pair").applyInArrow(_join_labels(min_percent, to_arrow_schema(schema)), schema)


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when 100 * |A and B| >= min_percent * |A or B|
    for their sets of distinct ``shingle_words``-word shingles (words are
    runs of characters other than ASCII white space, A-Z lower-cased);
    ``component_id`` is the smallest id reachable over links. A text with
    fewer words has its whole sequence as its one shingle. Null, empty and
    blank texts have no shingle, link with nothing and are their own class.
    Rows that repeat an id share its class; a row without id gets the class
    of its text, or null. Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType
    prints = source.mapInArrow(_fingerprints(shingle_words, min_percent), T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])).checkpoint()
    clusters = _candidate_clusters(prints)
    sets = source.join(clusters, "id").mapInArrow(_attach_sets(shingle_words), T.StructType([
        T.StructField("id", id_type), T.StructField("cluster", id_type),
        T.StructField("blocks", T.IntegerType()), T.StructField("shingles", T.BinaryType())])).checkpoint()
    classes = _join_blocks(sets, min_percent, id_type)
    if not classes.where("left_over").isEmpty():
        stars = star_forest(_links_of_rest(sets, classes, min_percent, id_type))
        classes = classes.join(stars.withColumnRenamed("hi", "label"), "label", "left").withColumn(
            "label", F.coalesce("lo", "label"))
    classes = classes.select("id", F.col("label").alias("component_id"))
    texts = prints.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"))
    texts = texts.join(classes, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("class"))
    return prints.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        texts, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("class", "id").alias("component_id"))
