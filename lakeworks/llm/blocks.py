"""Questions of text blocks to a table too large for any machine, asked and answered by shuffles.

Documents are dealt into blocks of a few megabytes. Each block sends its distinct keys, packed,
to shards that share out the key space; a shard sees all blocks' keys and answers each block.
A key held by a third of all documents costs one entry per block, so no key is hot. The texts
themselves are shuffled once: every later use of the same blocks reads the same exchange.

There are as many shards as blocks, so a row from every block to every shard would make the
number of rows grow with the square of the input. Messages therefore travel in bundles, over as
many hops as there are digits in the number of blocks (to the base ``FAN``). Each hop sets one
digit of the address, and no task sends more than ``FAN`` bundles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
FAN = 256  # one hop up to 2 GB of text, two up to 500 GB, three up to 140 TB
BUNDLES = "node int, sent binary"
Message = tuple[int, bytes]


def deal(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """``(block, key, text)`` and the number of blocks; a document of any length stays whole."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-total // BLOCK_BYTES))
    size = F.octet_length(text)
    return docs.select(F.pmod(F.xxhash64(key, size), F.lit(count)).cast("int").alias("block"), F.col(key), F.col(text)), count


class Post:
    """Carries rows of ``schema`` between ``count`` numbered tasks, to the one that column ``to`` names."""

    def __init__(self, count: int, to: str, schema: pa.Schema):
        self.to, self.schema, self.widths = to, schema, [1]
        while self.widths[0] * FAN < count:
            self.widths.insert(0, self.widths[0] * FAN)

    def pack(self, messages: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """The bundles in which a task sends its messages on."""
        width = self.widths[hop]
        node = messages.column(self.to).to_numpy() // width * width + sender % width
        if np.any(node[1:] < node[:-1]):
            order = np.argsort(node, kind="stable")
            messages, node = messages.take(order), node[order]
        begin = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.zeros(0, np.int64)
        whole = messages.select(self.schema.names).combine_chunks()
        sent = [
            whole.slice(a, b - a).to_batches()[0].serialize().to_pybytes()
            for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(node)], strict=False)
        ]
        return pa.table({"node": pa.array(node[begin], pa.int32()), "sent": pa.array(sent, pa.binary())})

    def open(self, bundles: pa.Table) -> pa.Table:
        """The messages in all bundles that a task received."""
        held = [pa.ipc.read_record_batch(pa.py_buffer(x), self.schema) for x in bundles.column("sent").to_pylist()]
        return pa.Table.from_batches(held, self.schema)

    def carry(self, bundles: DataFrame) -> DataFrame:
        """Takes packed bundles over the remaining hops; those of one ``node`` are then for that task."""
        for hop in range(1, len(self.widths)):
            bundles = bundles.groupBy("node").applyInArrow(self._relay(hop), BUNDLES)
        return bundles

    def _relay(self, hop: int):
        return lambda bundles: self.pack(self.open(bundles), bundles.column("node")[0].as_py(), hop)


def sending(post: Post, write: Callable[[pa.Table], pa.Table]):
    """Posts the messages that ``write`` makes of a block's rows."""
    return lambda rows: post.pack(write(rows), rows.column("block")[0].as_py())


def replying(asked: Post, told: Post, answer: Callable[[pa.Table], pa.Table]):
    """Posts the messages that ``answer`` makes of all those a shard received."""
    return lambda bundles: told.pack(answer(asked.open(bundles)), bundles.column("node")[0].as_py())


_PACKED = pa.schema({"shard": pa.int32(), "block": pa.int32(), "told": pa.binary()})
_TOLD = pa.schema({"block": pa.int32(), "told": pa.binary()})


def ask(
    blocks: DataFrame,
    count: int,
    question: Callable[[pa.Table, np.ndarray], Iterable[Message]],
    answer: Callable[[list[np.ndarray]], list[np.ndarray]],
    so_far: DataFrame | None = None,
) -> DataFrame:
    """What the shards answer the ``count`` blocks, in bundles for :func:`tell`.

    ``question`` gets a block's rows and all it was told so far (sorted), and yields a shard and
    packed 64-bit numbers for it. ``answer`` gets the numbers of every block that asked a shard,
    and returns as many arrays of 64-bit numbers.
    """
    out, back = Post(count, "shard", _PACKED), Post(count, "block", _TOLD)
    asked = out.carry(tell(blocks, so_far, _asking(question, out), BUNDLES))

    def reply(table: pa.Table) -> pa.Table:
        said = [np.frombuffer(x, np.uint64) for x in table.column("told").to_pylist()]
        told = [x.tobytes() for x in answer(said)]
        return pa.table({"block": table.column("block"), "told": pa.array(told, pa.binary())}).filter(
            pa.array([len(x) > 0 for x in told])
        )

    found = back.carry(asked.groupBy("node").applyInArrow(replying(out, back, reply), BUNDLES))
    return found if so_far is None else so_far.unionByName(found)


def _asking(question, post: Post):
    def run(rows: pa.Table, told: np.ndarray) -> pa.Table:
        block = rows.column("block")[0].as_py()
        sent = [(s, x) for s, x in question(rows, told) if len(x)]
        columns = [s for s, _ in sent], [block] * len(sent), [x for _, x in sent]
        return post.pack(pa.table(list(columns), schema=_PACKED), block)

    return run


def tell(blocks: DataFrame, told: DataFrame | None, use: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Runs ``use`` on the rows of each block and everything the block was told (sorted)."""
    if told is None:
        return blocks.groupBy("block").applyInArrow(lambda rows: use(rows, np.zeros(0, np.uint64)), schema)
    post = Post(1, "block", _TOLD)

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        said = [np.frombuffer(x, np.uint64) for x in post.open(answers).column("told").to_pylist()]
        return use(rows, np.sort(np.concatenate(said)) if said else np.zeros(0, np.uint64))

    return blocks.groupBy("block").cogroup(told.groupBy("node")).applyInArrow(run, schema)


def by_shard(keys: np.ndarray, rows: np.ndarray, shards: int) -> Iterable[Message]:
    """Sends each row (one or more 64-bit numbers) to the shard of its key."""
    shard = (keys >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = rows[order]
    for s in np.flatnonzero(np.diff(edges)).tolist():
        yield s, rows[edges[s] : edges[s + 1]].tobytes()


def among(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(held):
        return np.zeros(len(values), bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values
