"""A signed list of a collection: hash trees over its documents, and a proof for each.

Every document is a leaf, a hash of its fields. In each language the leaves, in
order of their ids, are hashed two by two, level by level, up to one hash (a last
node alone is hashed alone); these hashes, in order of their languages, go up in
the same way to the root. Whoever holds the root can check one document with its
proof, the hashes beside its way up, without reading any other document.

* **Trees**: 256 neighbouring nodes (a tile) give their next eight levels in one
  task, so few passes reach the top and no task holds more than one tile.
* **Proofs** by pointer jumping: each node starts with the step to its parent.
  Every round joins the nodes with the ones where their ways end so far and puts
  both ways together, which doubles them. Only nodes that others can still reach
  take part, so after the leaves themselves the table shrinks fast.

A way is a string of 33-byte steps: which side the neighbour is on, and its hash.

Null fields count as ``-``. Repeated rows are leaves of their own, with equal
hashes; their order does not matter. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TILE = 8  # levels in a tile
STEP = 33  # bytes
PARTS = 256
ALONE, LEFT, RIGHT = "00", "01", "02"


def sha(text: Column) -> Column:
    return F.sha2(text, 256)


def field(value: Column) -> Column:
    """A field as its size in bytes, a colon and its text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, some of them changed."""
    return sha(F.concat(*(field(changed.get(name, F.col(name))) for name in FIELDS)))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their ``tree`` and its ``height``
    in levels. They are sorted over all tasks, so that no tree has to fit in one."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves").withColumn("part", F.shiftright("number", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rows").over(Window.partitionBy("tree"))
    height = F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0)
    shift = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")
    starts = parts.select("tree", "part", shift.alias("shift"), height.alias("height"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("part", "shift", "number")


def _raised(level: str) -> Column:
    """The hashes of the next level from an array of hashes."""
    return F.transform(
        F.sequence(F.lit(0), F.expr(f"(size({level}) - 1) div 2")),
        lambda i: sha(F.concat(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit("")))),
    )


def _steps(level: str, up: int) -> Column:
    """For each node of a level its place in the tile, hash and step to its parent."""

    def step(digest: Column, i: Column) -> Column:
        beside = F.get(level, F.when(i % 2 == 0, i + 1).otherwise(i - 1))
        side = F.when(beside.isNull(), F.lit(ALONE)).when(i % 2 == 0, F.lit(RIGHT)).otherwise(F.lit(LEFT))
        return F.struct(F.lit(up).alias("up"), i.alias("i"), digest.alias("digest"), F.unhex(F.concat(side, F.coalesce(beside, F.lit("0" * 64)))).alias("way"))

    return F.transform(level, step)


def _tiles(nodes: DataFrame, base: int) -> DataFrame:
    """The nodes of levels ``base`` to ``base + TILE``, from those of level ``base``."""
    tile = F.shiftright("place", TILE).alias("tile")
    rows = nodes.groupBy("tree", "height", tile).agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
    rows = rows.select("tree", "height", "tile", F.col("nodes.digest").alias("l0"))
    for up in range(TILE):
        below = F.lit(base + up) < F.col("height")
        rows = rows.withColumn(f"l{up + 1}", F.when(below, _raised(f"l{up}")).otherwise(F.array().cast("array<string>")))
    found = rows.select("tree", "height", "tile", F.explode(F.flatten(F.array(*(_steps(f"l{up}", up) for up in range(TILE + 1))))).alias("n"))
    place = F.expr(f"shiftright(shiftleft(tile, {TILE}), n.up)") + F.col("n.i")
    level = F.lit(base) + F.col("n.up")
    return found.select("tree", "height", level.alias("level"), place.alias("place"), F.col("n.digest").alias("digest"), F.when(level < F.col("height"), F.col("n.way")).alias("way"))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, height, place, digest), each
    with the step to its parent; a top node has none."""
    highest = leaves.agg(F.max("height")).first()[0] or 0
    levels, below = [], leaves
    for base in range(0, max(highest, 1), TILE):
        found, last = stored(_tiles(below, base), "tree-nodes"), F.col("level") == base + TILE
        levels.append(found.where(~last | (F.col("height") == base + TILE)))
        below = found.where(last & (F.col("height") > base + TILE))
    return reduce(DataFrame.union, levels)


def ways_up(nodes: DataFrame) -> DataFrame:
    """The whole way from every leaf to the top of its tree: (tree, place, way)."""
    highest, jump = nodes.agg(F.max("height")).first()[0] or 0, 1
    ways = nodes.select("tree", "height", "level", "place", F.coalesce("way", F.lit(b"")).alias("way"))
    while jump < highest:
        here = ways.where(F.col("level") % (2 * jump) == 0).withColumn("next", F.shiftright("place", jump))
        there = ways.where((F.col("level") >= jump) & (F.col("level") < F.col("height")))
        there = there.select("tree", (F.col("level") - jump).alias("level"), F.col("place").alias("next"), F.col("way").alias("rest"))
        joined = here.join(there, ["tree", "level", "next"], "left")
        ways = stored(joined.select("tree", "height", "level", "place", F.concat("way", F.coalesce("rest", F.lit(b""))).alias("way")), "ways")
        jump *= 2
    return ways.where("level = 0").select("tree", "place", "way")


def with_ways(rows: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` (tree, digest and more) with their ``place`` and ``way`` up, and each tree's ``top`` hash."""
    leaves = numbered(rows, *order)
    nodes = tree_nodes(leaves.select("tree", "height", "place", "digest"))
    return leaves.drop("height").join(ways_up(nodes), ["tree", "place"]), nodes.where("level = height").select("tree", F.col("digest").alias("top"))


def proofs(docs: DataFrame, *keep: str) -> DataFrame:
    """Each document's leaf and the ``way`` that proves it: (doc_id, leaf, subroot,
    root, way), and the columns ``keep`` of ``docs``, which these names must not clash with."""
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # null sorts first
    low, tops = with_ways(docs.select("doc_id", *keep, language.alias("tree"), leaf_hash().alias("digest")), "doc_id", "digest")
    high, root = with_ways(tops.select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("top").alias("digest")), "language")
    # one row for each language, dealt out so that no task gets all documents of a common one
    ends = high.join(root, "tree").select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("way").alias("rest"))
    ends = ends.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    whole = low.withColumn("part", (F.col("place") % PARTS).cast("int")).join(ends, ["tree", "part"])
    return whole.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("way", "rest").alias("way"), *keep)


def _over_steps(way: str, start: Column, each: Callable[[Column, Column, Column], Column]) -> Column:
    """Fold ``each(result, side, neighbour's hash)`` over the steps of a way."""
    steps = F.expr(f"transform(sequence(0, length({way}) div {STEP}), i -> substring({way}, i * {STEP} + 1, {STEP}))")
    steps = F.filter(steps, lambda s: F.length(s) > 0)
    return F.aggregate(steps, start, lambda done, s: each(done, F.hex(F.substring(s, 1, 1)), F.lower(F.hex(F.substring(s, 2, STEP - 1)))))


def folded_root(leaf: Column, way: str = "way") -> Column:
    """The root that a leaf and its way lead to."""
    return _over_steps(way, leaf, lambda h, side, beside: F.when(side == LEFT, sha(F.concat(beside, h))).when(side == RIGHT, sha(F.concat(h, beside))).otherwise(sha(h)))


def proof_hash(way: str = "way") -> Column:
    """One hash over all neighbours on a way, from the leaf up."""
    return sha(_over_steps(way, F.lit(""), lambda text, side, beside: F.when(side == ALONE, text).otherwise(F.concat(text, beside))))
