"""A Merkle tree over the rows of a table, grouped, and proofs that single rows belong to it.

The rows of a group, in order, are the leaves of a tree in which every sixteen neighbours have a
parent. The roots of all groups are in turn the leaves of the tree of the whole table. So a changed
row changes its group's root and the table's root, and sixteen-fold siblings per level are enough to
check one row without the others.

No task sees a whole group. Rows are numbered over range partitions, and each level is a window over
the sixteen nodes of a run. A level is a sixteenth of the one below it. The siblings on the way up are
found from the root down, since the rows of a run share all but the lowest of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightings.llm.staging import written
from sightings.operators.ordering import numbered

FANOUT = 16
# What a node is hashed with at each level: the digests to its left and to its right.
STEP = "struct<left:string,right:string>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def encoded(value: Column) -> Column:
    """A value with its length in UTF-8 bytes, so that neighbours can't run together; `-` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add `run`, and `left` and `right`, the digests of a node's siblings.

    Lag and lead reach every place of a run. The window is one run, so offsets past its ends, which its
    length and the node's slot would mask, find nothing.
    """
    run = Window.partitionBy("group", "run").orderBy("pos")
    none = F.lit("")
    before = [F.coalesce(F.lag("node", i).over(run), none) for i in range(FANOUT - 1, 0, -1)]
    after = [F.coalesce(F.lead("node", i).over(run), none) for i in range(1, FANOUT)]
    return nodes.withColumn("run", F.floor(F.col("pos") / FANOUT)).select(
        "*", F.concat(*before).alias("left"), F.concat(*after).alias("right")
    )


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of every level (group, pos, n, node), from the leaves to the last group's root."""
    levels = [leaves.select("group", "pos", "n", "node")]
    largest = levels[0].agg(F.max("n")).first()[0] or 0
    while largest > 1:
        first_children = _with_siblings(levels[-1].where("n > 1")).where(F.col("pos") % FANOUT == 0)
        parents = first_children.select(
            "group", F.col("run").alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"), digest(F.col("node"), F.col("right")).alias("node")
        )
        levels.append(written(parents, f"{name}-level-{len(levels)}"))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each group: group, node."""
    alone = [level.where("n = 1").select("group", "node") for level in levels]
    found = alone[0]
    for level in alone[1:]:
        found = found.unionByName(level)
    return found


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to each leaf `above`'s struct `up` of its group, with the leaf's own steps before `up.path`.

    `above` has group and up, with up.path leading on from the group's root. Going down, every level
    puts its siblings before the path that the run's parent has.
    """
    paths = None
    for i in reversed(range(len(levels))):
        nodes = leaves if i == 0 else levels[i]
        roots = above.join(levels[i].where("n = 1").select("group"), "group", "left_semi").select(
            "group", F.lit(0).cast("long").alias("run"), "up"
        )
        parents = roots if paths is None else paths.select("group", F.col("pos").alias("run"), "up").unionByName(roots)
        step = F.array(F.struct("left", "right").cast(STEP))
        path = F.when(F.col("n") > 1, F.concat(step, F.col("up.path"))).otherwise(F.col("up.path"))
        joined = _with_siblings(nodes).join(parents, ["group", "run"])
        paths = joined.withColumn("up", F.col("up").withField("path", path)).drop("left", "right", "run")
        if i:
            paths = written(paths, "manifest-paths")
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def audited(rows: DataFrame, columns: Sequence[str], group: str, key: str, received: Mapping[str, str]) -> DataFrame:
    """Build the tree over `rows` and check a received version of each row against it.

    A leaf hashes `columns`. Leaves are grouped by `group` and ordered by `key`, then by digest, NULL
    first in both cases; groups are ordered by the bytes of their value. `received` names, for columns
    that were sent along, the column of `rows` with the value that arrived.

    Returns for each row `key`, leaf, subroot (its group's), root, path (siblings from the lowest level
    up), folded_root (from the received values and the path) and verified. Equal rows are leaves of their
    own, in neighbouring places. A table without rows gives none.
    """
    leaf = digest(*[encoded(F.col(c)) for c in columns])
    arrived = digest(*[encoded(F.col(received.get(c, c))) for c in columns])
    changed = F.lit(False)
    for ours, theirs in received.items():
        changed = changed | ~F.col(ours).eqNullSafe(F.col(theirs))
    # Groups go by the encoded value, which is never NULL; `-` comes before all digits.
    hashed = rows.select(
        F.col(key).alias("key"), F.col(group).alias("value"), encoded(F.col(group)).alias("group"), leaf.alias("node"),
        F.when(changed, arrived).alias("arrived"),
    )
    # Numbering reads its input twice; texts are read and hashed only once.
    leaves = numbered(written(hashed, "manifest-hashes"), "group", ["key", "node"], "manifest-leaves")
    levels = _levels(leaves, "manifest")

    values = leaves.where("pos = 0").select("group", F.col("value").cast("string").cast("binary").alias("value"))
    subroots = _roots(levels).join(values, "group").select(F.lit(0).alias("group"), "value", F.col("group").alias("of"), "node")
    tops = numbered(subroots, "group", ["value"], "manifest-subroots")
    top_levels = _levels(tops, "manifest-top")
    root = _roots(top_levels).select(
        "group", F.struct(F.col("node").alias("root"), F.array().cast(f"array<{STEP}>").alias("path")).alias("up")
    )
    above = _with_paths(tops, top_levels, root).select(
        F.col("of").alias("group"), F.col("up").withField("subroot", F.col("node")).alias("up")
    )
    proven = _with_paths(leaves, levels, written(above, "manifest-groups"))
    checked = proven.withColumn("folded_root", folded(F.coalesce("arrived", "node"), F.col("up.path")))
    return checked.select(
        F.col("key").alias(key),
        F.col("node").alias("leaf"),
        "up.subroot",
        "up.root",
        "up.path",
        "folded_root",
        (F.col("folded_root") == F.col("up.root")).alias("verified"),
    )


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
