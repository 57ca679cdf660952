"""A trie of conversations by their common beginnings, with totals over every subtree.

A node is a distinct sequence of first turns; it is known by its depth and its smallest conversation. Totals over subtrees
come from a centroid decomposition: the node below which just over half of a component's turns lie is cut out, its subtree's
total is added to every node from there up to the component's top, and the parts go on alone. Each part has at most half the
turns, so rounds grow with the logarithm of the table, however deep or wide the trie is. Parts of up to COMPONENT turns are
summed up in one go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize, shuffle_partitions

COMPONENT = 1000
#: Rows of small components that one task sums up at a time, on average.
_TASK_ROWS = 50_000


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trails and nodes of the trie.

    Trails have a row for each conversation and depth, from the root (0) on: conv_id, depth, node (the smallest conversation
    that begins alike), parent (that of the node above) and is_end. Nodes have node, depth, parent, n_convs, chars (of the last
    turn) and below (the turns of all members from this one on).
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("depth", F.row_number().over(ordered))
    # Hashes of a turn in its place, combined over all turns up to it, tell sequences apart.
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    rows = rows.select("conv_id", "depth", F.length("text").cast("long").alias("chars"), *(h.alias(c) for h, c in zip(hashes, "ab")))
    roots = conversations.select("conv_id").union(turns.select("conv_id")).filter(F.col("conv_id").isNotNull()).distinct()
    zero = F.lit(0).cast("long")
    rows = rows.union(roots.select("conv_id", F.lit(0).alias("depth"), *(zero.alias(c) for c in ("chars", "a", "b"))))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("depth").over(Window.partitionBy("conv_id"))
    prefixes = rows.select("conv_id", "depth", "chars", *(F.bit_xor(c).over(upto).alias(c) for c in "ab"), last.alias("last"))
    prefixes = materialize(prefixes, "prefixes")

    below = F.sum(F.col("last") - F.col("depth") + 1).alias("below")
    groups = prefixes.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"), below)
    groups = materialize(groups, "prefix-groups")
    named = materialize(prefixes.join(groups.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("conv_id", "depth", "node", "last"), "named-prefixes")
    parent = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    trails = materialize(named.select("conv_id", "depth", "node", parent.alias("parent"), (F.col("depth") == F.col("last")).alias("is_end")), "trails")
    parents = trails.filter(F.col("conv_id") == F.col("node")).select("node", "depth", "parent")
    return trails, groups.select("node", "depth", "n_convs", "chars", "below").join(parents, ["node", "depth"])


def _small_totals(table: pa.Table, values: list[str]) -> pa.Table:
    """Adds to each row's values those of all rows below it in its component."""
    rows = table.to_pylist()
    at = {(r["node"], r["depth"]): r for r in rows}
    for r in sorted(rows, key=lambda r: -r["depth"]):
        above = at.get((r["parent"], r["depth"] - 1))
        if above is not None and (above["top"], above["top_depth"]) == (r["top"], r["top_depth"]):
            for v in values:
                above[v] += r[v]
    return pa.Table.from_pylist([{"node": r["node"], "depth": r["depth"]} | {v: r[v] + r[f"more_{v}"] for v in values} for r in rows], pa.schema([("node", pa.int64()), ("depth", pa.int32()), *((v, pa.int64()) for v in values)]))


def subtree_totals(nodes: DataFrame, trails: DataFrame, values: list[str], component: int = COMPONENT) -> DataFrame:
    """node, depth and the sums of the given long columns over each node's subtree, the node included."""
    key, top = ["node", "depth"], ["top", "top_depth"]
    more = [f"more_{v}" for v in values]
    root = nodes.filter("depth = 0").select("node").first()
    state = nodes.select(*key, "parent", "below", F.lit(root and root["node"]).cast("long").alias("top"), F.lit(0).alias("top_depth"), *values, *(F.lit(0).cast("long").alias(m) for m in more))
    ancestors = trails.select(F.col("conv_id").alias("node"), F.col("depth").alias("cut_below"), F.col("node").alias("child"), F.col("parent").alias("above_child"))
    state, done = materialize(state, "components"), None
    while True:
        sizes = materialize(state.groupBy(top).agg(F.max("below").alias("size")), "component-sizes")
        large = sizes.filter(F.col("size") > component)
        small = state.join(large, top, "left_anti")
        parts = max(shuffle_partitions(nodes.sparkSession), small.count() // _TASK_ROWS)
        summed = small.groupBy(F.pmod(F.xxhash64(*top), F.lit(parts))).applyInArrow(lambda t: _small_totals(t, values), f"node long, depth int, {', '.join(f'{v} long' for v in values)}")
        done = summed if done is None else done.union(summed)
        if large.isEmpty():
            return done

        # The nodes with more than half of a component below them form a chain; its end is the centroid.
        heavy = state.join(large, top).filter(2 * F.col("below") > F.col("size"))
        centroids = heavy.groupBy(top).agg(F.max(F.struct("depth", "node", "below")).alias("c"))
        centroids = materialize(centroids.select(*top, F.col("c.depth").alias("cut"), F.col("c.node").alias("centroid"), F.col("c.below").alias("cut_size")), "centroids")
        cut = state.join(centroids, top).withColumn("cut_below", F.col("cut") + 1)
        # A node is below the centroid if its own conversation passes it; the next node on that way is the top of its new component.
        deep = cut.filter("depth > cut").join(ancestors, ["node", "cut_below"])
        cut = cut.filter("depth <= cut").withColumns({"child": F.lit(None).cast("long"), "above_child": F.lit(None).cast("long")}).unionByName(deep)
        is_cut = (F.col("node") == F.col("centroid")) & (F.col("depth") == F.col("cut"))
        inside = F.coalesce(F.col("above_child") == F.col("centroid"), F.lit(False))
        cut = materialize(cut.withColumn("side", F.when(is_cut, 0).when(inside, 1).otherwise(2)), "cut-components")

        totals = cut.filter("side < 2").groupBy(top).agg(*(F.sum(v).alias(f"cut_{v}") for v in values))
        totals = materialize(centroids.join(totals, top), "centroid-totals")
        found = cut.filter("side = 0").select(*top, *key, *more).join(totals, top)
        done = done.union(found.select(*key, *(F.col(f"cut_{v}") + F.col(f"more_{v}") for v in values)))
        way = trails.select(F.col("conv_id").alias("centroid"), "depth", "node").join(totals, "centroid").filter("depth >= top_depth and depth < cut")
        way = way.select("node", "depth", F.col("cut_size").alias("less"), *(f"cut_{v}" for v in values))
        rest = cut.filter("side = 2").select(state.columns).join(way, key, "left")
        rest = rest.select(*key, "parent", (F.col("below") - F.coalesce("less", F.lit(0))).alias("below"), *top, *values, *((F.col(m) + F.coalesce(f"cut_{v}", F.lit(0))).alias(m) for m, v in zip(more, values)))
        inner = cut.filter("side = 1").select(*key, "parent", "below", F.col("child").alias("top"), F.col("cut_below").alias("top_depth"), *values, *more)
        state = materialize(rest.union(inner), "components")


def _ends(trails: DataFrame) -> DataFrame:
    """ends_sha256 of every node at which conversations end: of their ids in ascending order, joined by commas.

    Ids are joined in runs of neighbours first; one task then reads a node's runs in order and hashes them one by one.
    """
    runs = trails.filter("is_end").groupBy("node", "depth", F.shiftright("conv_id", 10).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, rows = None, None, []
        for batch in batches:
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    rows.append((*last, digest.hexdigest()))
                last, digest = (node, depth), hashlib.sha256(ids.encode())
            yield from _batch(rows)
            rows = []
        yield from _batch([(*last, digest.hexdigest())] if last else [])

    def _batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            columns = zip(zip(*rows), (pa.int64(), pa.int32(), pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["node", "depth", "ends_sha256"])

    return runs.repartition("node", "depth").sortWithinPartitions("node", "depth", "run").mapInArrow(hashed, "node long, depth int, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations in `turns`.

    conv_id is the smallest member, parent_conv_id that of the node above, saved_tokens the characters that storing shared
    turns once saves in the node's subtree. Turns are ordered by `turn` (null first), then role and text; null roles and texts
    are empty. `conversations` may name conversations without turns, which end at the root. Rows without conv_id are left out.
    """
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    conversations = turns.select("conv_id").limit(0) if conversations is None else conversations.select(F.col("conv_id").cast("long"))
    trails, nodes = prefix_nodes(turns, conversations)
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    leaf = (F.col("n_children") == 0).cast("long")
    nodes = materialize(nodes.withColumns({"n_leaves": leaf, "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}), "trie-nodes")
    totals = subtree_totals(nodes, trails, ["n_leaves", "saved_tokens"])
    known = nodes.drop("n_leaves", "saved_tokens").join(totals, ["node", "depth"]).join(_ends(trails), ["node", "depth"], "left")
    return known.select(
        F.col("node").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
