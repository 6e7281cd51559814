"""The tree of shared beginnings of conversations, peeled from its deepest turns upwards."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.landing import landed

# A path is the codes of a conversation's turns in a row: 16 bytes of MD5 over role and text, 4 of the text's length.
TURN_BYTES = 20
# Paths, and bytes of them, that a task peels at a time.
CHUNK_PATHS, CHUNK_BYTES = 20_000, 32 << 20
# Conversation ids are joined to text in pieces of 2 ** PIECE_BITS neighbouring numbers.
PIECE_BITS = 13

NOTHING = hashlib.sha256().hexdigest()
STEM = "path binary, n_convs long, conv_id long, n_children long, n_leaves long, saved long, ends string"
PEELED = STEM + ", depth int, node binary, parent binary"
_TYPES = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.int32(), pa.binary(), pa.binary()]
_NAMES = [part.split()[0] for part in PEELED.split(", ")]


class Stem:
    """What is known of a node so far: members, smallest member, and sums over its finished children."""

    __slots__ = ("n_convs", "conv_id", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, n_convs=0, conv_id=None, n_children=0, n_leaves=0, saved=0, ends=None):
        self.n_convs, self.conv_id, self.n_children = n_convs, conv_id, n_children
        self.n_leaves, self.saved, self.ends = n_leaves, saved, ends

    def add(self, other: Stem) -> None:
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends

    def values(self) -> tuple:
        return self.n_convs, self.conv_id, self.n_children, self.n_leaves, self.saved, self.ends


def peel(stems: list[tuple[bytes, Stem]], edges: tuple[bytes, ...]) -> Iterator[tuple]:
    """Finish the nodes of some paths, deepest first.

    At every depth the conversations that end there join what is left of longer ones; each node is then
    complete, loses its last turn and is added to the node above. Nodes on the way to one of the ``edges``
    may go on outside these paths. They are returned as they stand, without ``node`` and ``parent``.
    """
    ending = defaultdict(list)
    for path, stem in stems:
        ending[len(path) // TURN_BYTES].append((path, stem))
    left: dict[bytes, Stem] = {}
    for depth in range(max(ending), -1, -1):
        for path, stem in ending.pop(depth, ()):
            left.setdefault(path, Stem()).add(stem)
        above: dict[bytes, Stem] = {}
        for path, stem in left.items():
            if any(edge.startswith(path) for edge in edges):
                yield path, *stem.values(), depth, None, None
                continue
            length = int.from_bytes(path[-4:], "big")
            stem.saved += (stem.n_convs - 1) * length
            stem.n_leaves = stem.n_leaves or 1
            rest = path[:-TURN_BYTES] if path else None
            yield (None, *stem.values(), depth, hashlib.md5(path).digest(), None if rest is None else hashlib.md5(rest).digest())
            if rest is not None:
                above.setdefault(rest, Stem()).add(Stem(stem.n_convs, stem.conv_id, 1, stem.n_leaves, stem.saved))
        left = above


def _peel_sorted(whole: bool, chunk_paths: int):
    """Peel rows of stems that come sorted by path; ``whole`` if this task has all there are."""
    def peeled(stems: list) -> pa.RecordBatch:
        rows = peel(stems, () if whole else (stems[0][0], stems[-1][0]))
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, size, deepest = [], 0, 0
        for batch in batches:
            for path, *values in zip(*(column.to_pylist() for column in batch.columns)):
                stems.append((path, Stem(*values)))
                size, deepest = size + len(path), max(deepest, len(path) // TURN_BYTES)
                # Up to two nodes per level stay open; so many paths at a time leave at most a quarter of them.
                if not whole and (len(stems) >= chunk_paths or size >= CHUNK_BYTES) and len(stems) > 8 * deepest:
                    yield peeled(stems)
                    stems, size, deepest = [], 0, 0
        if stems:
            yield peeled(stems)
    return run


def _close_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stem per distinct conversation, from its pieces in order; ids pass through the hash and aren't kept."""
    here, stem, digest = None, Stem(), hashlib.sha256()
    for batch in batches:
        done = []
        for path, n, smallest, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if path != here:
                if here is not None:
                    done.append((here, *stem.values()[:5], digest.hexdigest()))
                here, stem, digest = path, Stem(), hashlib.sha256()
            digest.update((("," if stem.n_convs else "") + ids).encode())
            stem.add(Stem(n, smallest))
        yield _stems(done)
    if here is not None:
        yield _stems([(here, *stem.values()[:5], digest.hexdigest())])


def _stems(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 7, _TYPES)], _NAMES[:7])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; its turns' texts stay where they are."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    code = F.concat(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary")),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), code.alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["code"])
    return (coded.where("conv_id is not null").groupBy("conv_id").agg(codes.alias("codes"))
            .select("conv_id", F.unhex(F.array_join("codes", "")).alias("path")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_paths: int = CHUNK_PATHS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    Reads ``conv_id``, ``turn`` (null first), ``role`` and ``text`` (null counts as empty).
    ``conversations`` may name further ones by ``conv_id``, which have no turns if ``turns`` has none.
    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on), ``saved_tokens`` (characters that need no
    second reading when shared beginnings are read once, from here on) and ``ends_sha256`` (SHA-256 of the sorted ids of the
    conversations that end here, joined by commas).

    Turns without a conv_id are left out; turns of equal number follow by role and then by a hash, repeated rows
    are repeated turns, and an empty table gives an empty result. A conversation's codes, 20 bytes a turn, must fit in a task.

    Equal conversations become one path first, however many they are. Paths are sorted over all tasks,
    and every task peels its own. Only nodes that reach across the border of two tasks go on to the next turn,
    a few for each task, so a beginning that most conversations share needs no task of its own.
    """
    paths = conversation_paths(turns, conversations)
    pieces = (paths.groupBy("path", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.count("*").alias("n"), F.min("conv_id").alias("smallest"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    stems = (pieces.repartitionByRange("path").sortWithinPartitions("path", "piece")
             .select("path", "n", "smallest", "ids").mapInArrow(_close_endings, STEM))
    rounds = [landed(stems.mapInArrow(_peel_sorted(False, chunk_paths), PEELED), "trie")]
    while True:
        open_nodes = rounds[-1].where("node is null").select(*_NAMES[:7])
        count = open_nodes.count()
        if not count:
            break
        whole = count <= chunk_paths
        dealt = open_nodes.coalesce(1) if whole else open_nodes.repartitionByRange(-(-count // (4 * chunk_paths)), "path")
        rounds.append(landed(dealt.sortWithinPartitions("path").mapInArrow(_peel_sorted(whole, chunk_paths), PEELED), "trie"))
    nodes = rounds[0]
    for further in rounds[1:]:
        nodes = nodes.union(further)
    nodes = nodes.where("node is not null")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")))
