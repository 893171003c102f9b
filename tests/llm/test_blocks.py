"""Messages between blocks: all arrive, and their bundles grow with the number of blocks, not its square."""

import pyarrow as pa

from lakeworks.llm import blocks

SCHEMA = pa.schema({"block": pa.int32(), "shard": pa.int32()})


def exchanged(spark, count):
    """Every block writes to every shard; returns the bundles of the last hop and the messages by receiver."""
    post = blocks.Post(count, "shard", SCHEMA)
    write = lambda rows: pa.table({"block": [rows.column("block")[0].as_py()] * count, "shard": range(count)}, schema=SCHEMA)
    sent = spark.range(count).selectExpr("cast(id as int) as block").groupBy("block").applyInArrow(blocks.sending(post, write), blocks.BUNDLES)
    last = post.carry(sent).collect()
    held = {}
    for row in last:
        opened = post.open(pa.table({"sent": [bytes(row.sent)]}))
        assert set(opened.column("shard").to_pylist()) == {row.node}
        held.setdefault(row.node, []).extend(opened.column("block").to_pylist())
    return sent.count(), len(last), held


def test_bundles_grow_with_the_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN", 4)
    for count in (1, 4, 15, 64):
        first, last, held = exchanged(spark, count)
        assert {s: sorted(b) for s, b in held.items()} == {s: list(range(count)) for s in range(count)}
        assert max(first, last) <= 4 * count
