"""Place rows in shards by a weighted hash tree of regions, racks and shards.

A row descends the tree one level at a time.  At each node every child draws
a pseudo-random time from the row's key and the child's path, divided by the
child's weight (the number of shards below it, each counted with its own
weight); the earliest child wins.  Each child thus wins in proportion to its
weight.  When a weight changes, only draws of that child change, so rows move
only into or out of the subtrees whose weights changed.  A shard added as a
region of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.llm.common import number_rows

# A tree is a shard's weight, or named children: {"region": {"rack": {shard number: weight}}}.
Tree = dict


def even_tree(n_shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards 0 to ``n_shards - 1`` of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(n_shards):
        rack, region = shard // per_rack, shard // (per_rack * racks)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, name: str, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more region that holds a single new shard."""
    if name in tree:
        raise ValueError(f"region {name!r} exists")
    return tree | {name: {"rack": {shard: weight}}}


def _weight(node: Tree | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _descend(key: Column, node: Tree, path: str) -> Column:
    children = [(f"{path}/{name}", name, child) for name, child in node.items() if _weight(child) > 0]
    if not children:
        raise ValueError(f"no shard with a weight below {path or 'the root'}")
    below = [_descend(key, child, at) if isinstance(child, dict) else F.lit(name) for at, name, child in children]
    if len(below) == 1:
        return below[0]

    def time(at: str, weight: float) -> Column:
        # 53 random bits as a number between 0 and 1, both excluded.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(at)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return -F.ln(draw) / F.lit(weight)

    times = [F.struct(time(at, _weight(child)).alias("time"), F.lit(i).alias("child"))
             for i, (at, _, child) in enumerate(children)]
    first = F.array_min(F.array(*times))["child"]
    return F.element_at(F.array(*below), first + 1) if not isinstance(children[0][2], dict) else _choose(first, below)


def _choose(index: Column, options: list[Column]) -> Column:
    chosen = F.when(index == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        chosen = chosen.when(index == i, option)
    return chosen


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key.  Null keys all fall into one shard."""
    return _descend(key, tree, "").cast("int")


def assign_shards(
    rows: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text", grown: Tree | None = None
) -> DataFrame:
    """Shard, gapless slot and size of every row.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1 for its end
    mark; a null text has none), ``text_crc32`` (unsigned, of the UTF-8 text),
    ``shard``, ``slot`` (from 0 in each shard) and ``grown_shard`` (the shard
    under the tree ``grown``, or null).  The text never leaves its scan task.
    Repeated rows share a shard and get slots of their own; an empty table
    gives no rows; other columns are ignored.
    """
    key = F.col(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = rows.select(
        key,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_rows(placed, "shard", [id_col], "slot").select(
        id_col, "size", "text_crc32", "shard", "slot", "grown_shard"
    )
