"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every turn becomes a fixed-length mark of its role and text, so a conversation
is a string of marks and a prefix of turns a prefix of that string. The strings
are sorted into shards. Between two neighbouring shards lie the splitters, the
last string of one and the first of the next; the nodes on their common path are
the only ones that span shards. How deep that path goes at either end of each
shard is all that a shard must know of the trie of splitters, so this is what is
broadcast: two numbers a shard. With them, one pass over a sorted shard finishes
every other node. The spanning nodes, the skeleton, leave partial sums that one
aggregation combines.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root

#: Characters of a turn's mark.
MARK = 32
#: Turns in a shard, about; it bounds the memory of a task.
SHARD_TURNS = 400_000
#: Conversation ids that are joined at a time for the digest of a node.
ID_CELL = 256
_NO_IDS = hashlib.sha256().hexdigest()


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``path``, its turns in order as (mark, n_bytes).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, NULL
    first; equal ones by role and then by mark. A NULL role or text counts as
    empty. Rows without a conv_id are left out. Texts are not shuffled, only marks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    marked = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), mark.alias("mark"), F.octet_length(text).cast("long").alias("n_bytes")).alias("entry"))
    ordered = F.sort_array(F.collect_list("entry"))
    return marked.groupBy("conv_id").agg(F.transform(ordered, lambda e: F.struct(
        e["mark"].alias("mark"), e["n_bytes"].alias("n_bytes"))).alias("path"))


def _sorted_shards(paths: DataFrame) -> DataFrame:
    """Conversations in the order of their paths, equal ones together, with their ids in joined lists."""
    cells = (
        paths.select("conv_id", F.array_join("path.mark", "").alias("marks"), F.col("path.n_bytes").alias("sizes"))
        .groupBy("marks", F.floor(F.col("conv_id") / ID_CELL).alias("cell"))
        .agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("marks", "cell", "sizes", F.size("ids").alias("n"), F.col("ids")[0].alias("least"),
                F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .checkpoint()
    )
    turns = cells.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = int(turns // SHARD_TURNS) + 1
    return cells.repartitionByRange(shards, "marks").sortWithinPartitions("marks", "cell").checkpoint()


def _shared_turns(a: Column, b: Column) -> Column:
    """The number of turns two paths begin with in common."""
    turns = F.least(F.length(a), F.length(b)) / MARK
    same = F.transform(F.sequence(F.lit(0), turns.cast("int")), lambda n: F.substr(a, n * MARK + 1, F.lit(MARK)) == F.substr(b, n * MARK + 1, F.lit(MARK)))
    return F.coalesce(F.array_position(same, False), F.lit(0)) - 1


def splitter_depths(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """Per shard with rows: how many turns its first path shares with the shard before, and its last with the next.

    -1 where there is no such shard. One pair of numbers per shard reaches the Spark driver.
    """
    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("marks").alias("first"), F.max("marks").alias("last"))
    order = Window.orderBy("shard")  # one row per shard
    around = ends.select("shard", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    depths = around.select("shard", F.coalesce(_shared_turns(F.col("first"), F.col("before")), F.lit(-1)),
                           F.coalesce(_shared_turns(F.col("last"), F.col("after")), F.lit(-1)))
    return {row[0]: (row[1], row[2]) for row in depths.collect()}


_SUMS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("shard int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, skeleton string, below string")


class _Shard:
    """One pass over a sorted shard: nodes in the order they begin, those on the current path still open."""

    def __init__(self, before: int, after: int):
        self.before, self.after = before, after
        self.sums = {name: array("q") for name in _SUMS}
        self.depths, self.parents, self.ends = array("q"), array("q"), {}
        self.open: list[int] = []
        self.sizes: list[int] = []
        self.marks, self.first, self.digest = None, None, None

    def add(self, marks: str, sizes: list[int], n: int, least: int, ids: str) -> None:
        """Take the next row: ``n`` conversations of one path, their smallest id and their joined ids."""
        if marks != self.marks:
            if self.marks is None:
                self.first = marks
            else:
                self._end_path()
                shared = 0
                while marks[shared:shared + MARK] == self.marks[shared:shared + MARK] != "":
                    shared += MARK
                while len(self.open) > shared // MARK + 1:
                    self._close()
            for depth in range(len(self.open), len(marks) // MARK + 1):
                self._begin(depth, sizes[depth - 1] if depth else 0)
            self.marks, self.digest = marks, hashlib.sha256(ids.encode())
        else:
            self.digest.update(b"," + ids.encode())
        at = self.open[-1]
        self.sums["n_convs"][at] += n
        self.sums["conv_id"][at] = min(self.sums["conv_id"][at], least)

    def _continues(self, at: int) -> bool:
        """Whether a node began in the shard before: the first nodes of a shard are those of its first path."""
        return at <= self.before

    def _begin(self, depth: int, size: int) -> None:
        at, parent = len(self.depths), self.open[-1] if self.open else -1
        if parent >= 0 and not self._continues(at):
            self.sums["n_children"][parent] += 1
        self.open.append(at)
        self.depths.append(depth)
        self.parents.append(parent)
        self.sums["conv_id"].append((1 << 63) - 1)
        self.sums["n_convs"].append(0)
        self.sums["n_children"].append(0)
        self.sums["n_leaves"].append(0)
        # A text shared by n conversations is needed once: n times its size less one, which counts where it begins.
        self.sums["saved_tokens"].append(0 if self._continues(at) else -size)
        self.sizes[depth:] = [size]

    def _end_path(self) -> None:
        self.ends[self.open[-1]] = self.digest.hexdigest()

    def _close(self, spans: bool = False) -> None:
        """Finish the deepest open node and add its sums to its parent's."""
        at, sums = self.open.pop(), self.sums
        if not (sums["n_children"][at] or spans or self._continues(at)):
            sums["n_leaves"][at] = 1
        sums["saved_tokens"][at] += sums["n_convs"][at] * self.sizes[self.depths[at]]
        parent = self.parents[at]
        if parent >= 0:
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                sums[name][parent] += sums[name][at]
            sums["conv_id"][parent] = min(sums["conv_id"][parent], sums["conv_id"][at])

    def finish(self, shard: int) -> Iterator[pa.RecordBatch]:
        """All nodes; those that span shards carry their name in ``skeleton``, their children in ``below``."""
        self._end_path()
        skeleton = {}
        for marks, deepest, path in ((self.first, self.before, range(self.before + 1)), (self.marks, self.after, self.open[:self.after + 1])):
            name = hashlib.md5()
            for depth, at in zip(range(deepest + 1), path):
                if depth:
                    name.update(marks[(depth - 1) * MARK:depth * MARK].encode())
                skeleton[at] = name.copy().hexdigest()
        while self.open:
            self._close(spans=len(self.open) <= self.after + 1)
        for start in range(0, len(self.depths), 50_000):
            places = range(start, min(start + 50_000, len(self.depths)))
            parents = [self.parents[at] for at in places]
            known = [None if parent < 0 or parent in skeleton else self.sums["conv_id"][parent] for parent in parents]
            columns = [
                [shard] * len(places), [self.depths[at] for at in places], [self.sums["conv_id"][at] for at in places], known,
                *[[self.sums[name][at] for at in places] for name in _SUMS[1:]],
                [self.ends.get(at) for at in places], [skeleton.get(at) for at in places], [skeleton.get(parent) for parent in parents]]
            fields = [part.split() for part in _NODES.split(", ")]
            types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
            yield pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)],
                                             names=[name for name, _ in fields])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) down.

    ``paths`` comes from ``turn_paths``: one row per conversation, a path may be
    empty. A node is named by its smallest member (``conv_id``) and its depth.
    Columns: conv_id, depth, parent_conv_id (NULL at the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (bytes of
    text that need no second reading if every prefix is kept: over the subtree,
    members less one times the size of the last text) and ends_sha256 (digest of
    the ascending, comma-joined ids of conversations that end there). No
    conversations, no rows. The marks of one conversation must fit in memory.
    """
    checkpoint_root(paths.sparkSession)
    shards = _sorted_shards(paths)
    depths = splitter_depths(shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in filter(len, batches):
            if shard is None:
                number = batch["shard"][0].as_py()
                shard = _Shard(*depths[number])
            for row in zip(*[batch[name].to_pylist() for name in ("marks", "sizes", "n", "least", "ids")]):
                shard.add(*row)
        if shard is not None:
            yield from shard.finish(number)

    nodes = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(build, _NODES).checkpoint()
    spanning = nodes.filter("skeleton IS NOT NULL")
    whole = spanning.groupBy("skeleton", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in _SUMS[1:]],
        F.max("ends_sha256").alias("ends_sha256"), F.max("below").alias("below"))
    # Children of a spanning node find its name under their own shard, so that no key gathers them all.
    names = spanning.select("shard", "skeleton").join(whole.select("skeleton", F.col("conv_id").alias("_parent")), "skeleton").select(
        F.col("shard").alias("_shard"), F.col("skeleton").alias("_below"), "_parent")
    local = nodes.filter("skeleton IS NULL")
    found = (F.col("shard") == F.col("_shard")) & (F.col("below") == F.col("_below"))
    above = whole.select(F.col("skeleton").alias("_below"), F.col("conv_id").alias("_parent"))
    columns = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")]
    result = local.join(names, found, "left").select("conv_id", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *columns).union(
        whole.join(above, F.col("below") == F.col("_below"), "left").select("conv_id", F.col("_parent"), *columns))
    return result.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *columns[1:5], "ends_sha256")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The trie of prefixes of the conversations in ``turns`` (conv_id, turn, role, text)."""
    return prefix_trie(turn_paths(turns))
