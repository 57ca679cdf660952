"""A Merkle manifest of a data set: one digest that any change alters, and for each row the proof that it belongs.

The leaves of a branch (a language) stand in order of doc_id. Their places are not found by sorting: the ids of a branch are
kept as a bitmap of 64-bit words, empty words left out, with a directory of the ids before each word, so the place of a row
is its rank in the bitmap. Rows then go to the slots of arrays of 2**LEVELS leaves, and each array is reduced by LEVELS levels
at once; the arrays' tops are the leaves of the next pass. No group holds more than 2**16 rows, whatever the ids are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of the tree that one array of slots is reduced by.
LEVELS = 9
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts on end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """The digest of one row: each value as its length in bytes, a colon and its text, or a dash for null."""
    texts = [columns[name].cast("string") for name in COLUMNS]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _starts(counts: DataFrame, bits: int) -> DataFrame:
    """branch, at, start (the sum of n over smaller `at` of the branch) and total (over all of them).

    Counts are added up within groups of 2**bits neighbours, then over the groups' sums in the same way.
    """
    parent = F.shiftright("at", bits)
    before = Window.partitionBy("branch", "parent").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("parent", parent).withColumn("local", F.coalesce(F.sum("n").over(before), F.lit(0)))
    groups = counts.groupBy("branch", parent.alias("at")).agg(F.sum("n").alias("n"))
    spread = groups.agg(F.max(F.when(F.col("at").isin(0, -1), 0).otherwise(1))).first()[0]
    if spread:
        above = _starts(groups, 16)
    else:  # one group of non-negative numbers at most, and one of negative ones
        negative = F.sum(F.when(F.col("at") < 0, F.col("n")).otherwise(0)).over(Window.partitionBy("branch"))
        above = groups.select("branch", "at", F.when(F.col("at") < 0, 0).otherwise(negative).alias("start"), F.sum("n").over(Window.partitionBy("branch")).alias("total"))
    above = above.select("branch", F.col("at").alias("parent"), F.col("start").alias("first"), "total")
    return local.join(above, ["branch", "parent"]).select("branch", "at", (F.col("first") + F.col("local")).alias("start"), "total")


def with_ranks(rows: DataFrame) -> DataFrame:
    """Adds slot (the number of smaller doc_ids in the branch) and total (the branch's number of doc_ids) to each row.

    `rows` is read several times, so pass a stored table. Equal doc_ids of a branch share a slot.
    """
    word = F.shiftright("doc_id", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("doc_id").bitwiseAND(63).cast("int"))
    bitmap = materialize(rows.groupBy("branch", word.alias("at")).agg(F.bit_or(bit).alias("bits")), "bitmap")
    starts = _starts(bitmap.select("branch", "at", F.bit_count("bits").cast("long").alias("n")), 10)
    directory = materialize(bitmap.join(starts, ["branch", "at"]), "rank-directory")
    found = rows.withColumn("at", word).join(directory, ["branch", "at"])
    # Bits up to the row's own, which is one of them.
    upto = F.bit_count(F.call_function("shiftleft", F.col("bits"), (63 - F.col("doc_id").bitwiseAND(63)).cast("int")))
    return found.select(*rows.columns, (F.col("start") + upto - 1).alias("slot"), "total")


def _levels(leaves: Column, height: Column) -> Column:
    """The nodes of each level, from the leaves up to `height` levels above them."""
    pairs = lambda nodes: F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height)
    return F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(pairs(F.element_at(levels, -1)))))


def rooted(nodes: DataFrame, height: int, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """branch, row, path (the siblings of each level up to the root), subroot and root of every node.

    `nodes` has branch, slot, total (slots of the branch), node (a digest) and row (a struct that comes along), and no branch
    needs more than `height` levels. `beyond` takes branch and node (the branches' tops) and returns branch, subroot, root and
    the path from there. Of several nodes in one slot the smallest digest counts.
    """
    block = F.shiftright("slot", LEVELS)
    entries = F.array_sort(F.collect_set(F.struct(F.col("slot"), F.col("node"), F.col("row"))))
    filled = nodes.groupBy("branch", block.alias("block"), "total").agg(entries.alias("entries"))
    slots = F.filter("entries", lambda e, i: (i == 0) | (e["slot"] != F.get("entries", i - 1)["slot"]))
    bits = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    levels = _levels(F.transform(slots, lambda e: e["node"]), F.least(bits, F.lit(LEVELS)))
    blocks = materialize(filled.withColumn("levels", levels), "slots")

    top = F.element_at("levels", -1)[0]
    if height > LEVELS:
        tops = blocks.select("branch", F.col("block").alias("slot"), (F.shiftright(F.col("total") - 1, LEVELS) + 1).alias("total"), top.alias("node"), F.struct("block").alias("row"))
        above = rooted(tops, height - LEVELS, beyond).select("branch", "row.block", F.col("path").alias("rest"), "subroot", "root")
        joined = blocks.join(above, ["branch", "block"])
    else:
        joined = blocks.join(beyond(blocks.select("branch", top.alias("node"))).withColumnRenamed("path", "rest"), "branch")

    def siblings(slot: Column) -> Column:
        at = lambda k: F.call_function("shiftright", slot - F.shiftleft("block", LEVELS), k)
        left = lambda nodes, i: F.when(i % 2 == 1, F.get(nodes, i - 1)).otherwise("")
        right = lambda nodes, i: F.when(i % 2 == 0, F.coalesce(F.get(nodes, i + 1), F.lit(""))).otherwise("")
        own = F.slice("levels", F.lit(1), F.size("levels") - 1)
        return F.transform(own, lambda nodes, k: F.struct(left(nodes, at(k)).alias("before"), right(nodes, at(k)).alias("after")))

    each = F.transform("entries", lambda e: F.struct(e["row"].alias("row"), F.concat(siblings(e["slot"]), F.col("rest")).alias("path")))
    return joined.select("branch", "subroot", "root", F.explode(each).alias("e")).select("branch", "e.row", "e.path", "subroot", "root")


def _height(total: int | None) -> int:
    return max(0, (total or 1) - 1).bit_length()


def _join_branches(tops: DataFrame) -> DataFrame:
    """Makes the branches' tops the leaves of the last tree, in order of branch; there is one row for each branch."""
    order = Window.partitionBy(F.lit(0)).orderBy("branch")
    placed = tops.select(F.lit("").alias("branch"), (F.row_number().over(order) - 1).cast("long").alias("slot"), F.count("*").over(Window.partitionBy(F.lit(0))).alias("total"), "node", F.struct("branch", F.col("node").alias("subroot")).alias("row"))
    end = lambda t: t.select("branch", F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    return rooted(placed, _height(tops.count()), end).select("row.branch", "path", "row.subroot", "root")


def build_manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """doc_id, lang, leaf, path, subroot, root and presented of every distinct row of docs.

    Branches are the values of lang, null first, then in order of their bytes. `presented` may hold, for each row, the digest
    of another version of it, to be checked against the manifest; it comes along, and is the leaf itself by default. A row
    without doc_id has no place: its path, subroot and root are null. If different rows of a language share a doc_id, the one
    with the smallest digest stands in the tree, and the others don't verify. Columns beyond COLUMNS don't count.
    """
    leaf = leaf_digest({name: F.col(name) for name in COLUMNS})
    branch = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), branch.alias("branch"), leaf.alias("leaf"), (leaf if presented is None else presented).alias("presented"))
    leaves = materialize(leaves, "leaves")
    known = leaves.filter(F.col("doc_id").isNotNull())
    ranked = materialize(with_ranks(known), "ranked-leaves")
    nodes = ranked.select("branch", "slot", "total", F.col("leaf").alias("node"), F.struct("doc_id", "leaf", "presented").alias("row"))
    found = rooted(nodes, _height(ranked.agg(F.max("total")).first()[0]), _join_branches).select("branch", "row.*", "path", "subroot", "root")
    placeless = leaves.filter(F.col("doc_id").isNull()).distinct()
    every = found.unionByName(placeless, allowMissingColumns=True)
    return every.select("doc_id", F.when(F.col("branch") != "", F.expr("substring(branch, 2)")).alias("lang"), "leaf", "path", "subroot", "root", "presented")


def verification_report(manifest: DataFrame) -> DataFrame:
    """Folds each presented digest with its row's siblings, and tells whether that gives the manifest's root."""
    fold = F.aggregate("path", F.col("presented"), lambda node, s: digest(s["before"], node, s["after"]))
    proof = digest(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""))
    folded = manifest.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), fold.alias("folded_root"))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
