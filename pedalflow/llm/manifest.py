"""A Merkle tree over a data set: one digest for all rows, and a proof for each row that it belongs to it.

Rows are leaves of a tree per group; the groups' roots, in order of the groups,
are the leaves of one more tree.  The digits of a row's rank within its group
become columns.  Grouping them away one after another, the last digit first,
joins each run of neighbours into one node that keeps its children as nested
structs.  That happens within blocks of a fixed number of ranks, which stay in
their partition; the blocks' own digests are the next tier's rows.  A finished
block holds every digest that its leaves' proofs need, so one transformation and
one explode write them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.frames import broadcast_if_small
from pedalflow.session import work_dir

BLOCK_ROWS = 256        # leaves of a block at most


def digest_of(*values: Column) -> Column:
    """SHA-256 in hexadecimal of values as text, each as its number of bytes, a colon and itself; null is a hyphen."""
    text = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in text)), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and the ``steps`` of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def ranked(rows: DataFrame, arity: int) -> DataFrame:
    """``rows`` (group, key, digest, item) with their rank in the group by key and digest, and the tree's height.

    Rows are sorted across partitions, so those of a group lie in a row in each
    partition.  One offset per group and partition gives the ranks.
    """
    order = ("group", "key", "digest")
    seats = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .select("group", "digest", "item", F.monotonically_increasing_id().alias("seat")).checkpoint())
    part = F.shiftright("seat", 33)
    whole = Window.partitionBy("g")
    before = whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    runs = (seats.groupBy(F.col("group").alias("g"), part.alias("p")).agg(F.count("*").alias("n"), F.min("seat").alias("s"))
            .select("g", "p", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("s")).alias("shift"),
                    F.sum("n").over(whole).alias("size")))
    fewer = F.filter(F.lit([arity ** k for k in range(63) if arity ** k < 2 ** 63]), lambda leaves: leaves < F.col("size"))
    return (seats.join(broadcast_if_small(runs), (part == F.col("p")) & F.col("group").eqNullSafe(F.col("g")))
            .select("group", (F.col("seat") + F.col("shift")).alias("rank"), F.size(fewer).alias("height"), "digest", "item"))


def roll_up(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Rows (group, block, height, node) of ``nodes`` (group, rank, height, digest, item): one per block of ranks.

    ``node`` has a digest and, ``levels`` deep, the nodes below it as
    ``children``.  Above the height of its group's tree a node keeps the digest
    of its only child.
    """
    digits = [f"digit_{k}" for k in range(levels)]
    rank = F.col("rank")
    rows = nodes.select("group", "height", F.floor(rank / arity ** levels).alias("block"),
                        *((F.floor(rank / arity ** k) % arity).cast("int").alias(digit) for k, digit in enumerate(digits)),
                        F.struct("digest", "item").alias("node")).repartition("group", "block")
    for level, digit in enumerate(digits):
        keys = ["group", "block", "height", *digits[level + 1:]]
        run = F.col("run.node")
        joined = F.when(F.col("height") > level, F.sha2(F.concat_ws("", run["digest"]), 256)).otherwise(run["digest"][0])
        rows = (rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run"))
                .select(*keys, F.struct(joined.alias("digest"), run.alias("children")).alias("node")))
    return rows


def leaf_proofs(node: Column, level: int, height: Column, above: Column) -> Column:
    """An array of (item, steps) for the leaves ``level`` levels below a node whose own proof is ``above``."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), above.alias("steps")))
    digests = node["children"]["digest"]

    def below(child: Column, at: Column) -> Column:
        step = F.struct(F.concat_ws("", F.slice(digests, F.lit(1), at)).alias("before"),
                        F.concat_ws("", F.slice(digests, at + 2, F.size(digests))).alias("after"))
        own = F.filter(F.array(step), lambda _: height >= level)
        return leaf_proofs(child, level - 1, height, F.concat(own, above))

    return F.flatten(F.transform(node["children"], below))


def proofs(nodes: DataFrame, arity: int, grouped: bool) -> DataFrame:
    """Rows (item, steps, roots) for the ``nodes`` of ``ranked``.

    ``steps`` lead from the node to the root of all groups, ``roots`` are those
    on the way: of the group, if there are several, and of everything.
    """
    levels = next(k for k in range(1, 64) if arity ** (k + 1) > BLOCK_ROWS)
    blocks = roll_up(nodes, arity, levels).checkpoint()
    steps, roots, item = F.array().cast("array<struct<before:string,after:string>>"), F.array("node.digest"), F.struct("group", "block")
    higher = (blocks.agg(F.max("height")).first()[0] or 0) > levels
    if higher:
        rest = F.greatest(F.col("height") - levels, F.lit(0)).alias("height")
        upper = proofs(blocks.select("group", F.col("block").alias("rank"), rest, "node.digest", item.alias("item")), arity, grouped)
    elif grouped:
        upper = proofs(ranked(blocks.select(F.lit(0).alias("group"), F.col("group").alias("key"), "node.digest",
                                            item.alias("item")), arity), arity, False)
    if higher or grouped:
        # A block and the proof of its own digest meet by grouping, one row of each.
        none = lambda column: F.lit(None).cast(upper.schema[column].dataType).alias(column)
        found = upper.select("item.group", "item.block", F.lit(None).cast("int").alias("height"),
                             F.lit(None).cast(blocks.schema["node"].dataType).alias("node"), "steps", "roots")
        blocks = (blocks.select("group", "block", "height", "node", none("steps"), none("roots")).unionByName(found)
                  .groupBy("group", "block").agg(*(F.first(x, ignorenulls=True).alias(x)
                                                   for x in ("height", "node", "steps", "roots"))))
        steps, roots = F.col("steps"), F.col("roots") if higher else F.concat(roots, F.col("roots"))
    return (blocks.select(roots.alias("roots"), F.explode(leaf_proofs(F.col("node"), levels, F.col("height"), steps)).alias("leaf"))
            .select("leaf.item", "leaf.steps", "roots"))


def prove_rows(rows: DataFrame, digest: str = "leaf", group: str = "lang", key: str = "doc_id", arity: int = 2) -> DataFrame:
    """Columns (row, steps, subroot, root) for every row of a table whose column ``digest`` holds the rows' digests.

    Within a ``group`` leaves stand in the order of ``key`` and digest, and every
    ``arity`` neighbours become one node until a single one is left, the
    ``subroot``.  The subroots in order of the groups give ``root`` alike.  Nulls
    come first; a null group is a group of its own; repeated rows are leaves of
    their own.  ``steps`` hold, from the leaf up, the digests ``before`` and
    ``after`` a node among those it is joined with; ``row`` holds all columns of
    the table.  An empty table gives no rows.
    """
    work_dir(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                         F.struct("*").alias("item")).checkpoint()     # sorting reads them twice
    return (proofs(ranked(leaves, arity), arity, True)
            .select(F.col("item").alias("row"), "steps", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root")))
