"""Find the 64-bit keys that occur more than once in a corpus, without a row per key.

Every task packs its keys into arrays, one per key range (block). A block's arrays meet in one
task, which sorts them and answers each sender with the keys that occurred elsewhere too. What is
shuffled is thus a few bytes a key, and most keys (those that occur once) go no further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import slices

#: Keys that one task sorts at once, about.
BLOCK_KEYS = 700_000

_KINDS = {"ids": np.int64, "places": np.uint64, "keys": np.uint64, "commonness": np.uint8, "first_ids": np.int64,
          "middles": np.uint32, "ends": np.uint16}


def _schema(arrays: dict, group: str) -> str:
    return f"{group} long, other long, head binary, " + ", ".join(f"{k} binary" for k in arrays)


def _row(arrays: dict[str, np.ndarray], kinds: dict, group: int, other: int, head: bytes | None) -> list:
    return [group, other, head, *(arrays[k].astype(kinds[k], copy=False).tobytes() for k in kinds)]


def _batch(rows: list[list], kinds: dict, group: str) -> pa.RecordBatch:
    names = [group, "other", "head", *kinds]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * (1 + len(kinds))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def unpack(table: pa.Table, kinds: dict) -> dict[str, np.ndarray]:
    """The packed arrays of all rows, joined."""
    return {k: np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table.column(k)] or [np.zeros(0, t)])
            for k, t in kinds.items()}


def block_count(rows: DataFrame, column: str, bytes_per_key: float) -> int:
    """Blocks that hold about BLOCK_KEYS keys each, from the total size of the texts."""
    total = rows.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, round(total / bytes_per_key / BLOCK_KEYS))


def repeated_keys(rows: DataFrame, column: str, blocks: int,
                  keys_of: Callable[[pa.RecordBatch], tuple[dict[str, np.ndarray], bytes]],
                  finish: Callable[[dict[str, np.ndarray], bytes], pa.Table], schema: str, with_ids: bool = False,
                  short: bool = False) -> DataFrame:
    """Give each piece of the input its keys that occur at least twice, and what `finish` makes of them.

    `keys_of` takes a piece of the rows and returns the `keys` with the `places` they have in the
    piece and, if wanted, the `ids` of their rows; and bytes with whatever `finish` needs about the
    whole piece. `finish` gets those bytes and the repeated keys. With ids, these are sorted by id
    and place and have `first_ids`, the smallest id with that key. Without, they are sorted by place
    and have `commonness`, which grows with the number of occurrences (its logarithm, rounded).

    With `short`, a key is its block and its last 48 bits, which saves a quarter of what is shuffled.
    In a block, different keys then agree about once in a thousand blocks; use it where that does no harm.
    """
    key = ("middles", "ends") if short else ("keys",)
    entry = {k: _KINDS[k] for k in (("ids", "places", *key) if with_ids else ("places", *key))}
    answer = {k: _KINDS[k] for k in (("ids", "places", "keys", "first_ids") if with_ids else ("places", "keys", "commonness"))}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for n, piece in enumerate(slices(batches, column)):
            own, head = keys_of(piece)
            keys = own["keys"]
            block = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(block.astype(np.uint16) if blocks < 1 << 16 else block, kind="stable")
            if short:
                own = {k: v for k, v in own.items() if k != "keys"} | {"middles": keys >> np.uint64(16) & np.uint64(0xFFFFFFFF), "ends": keys & np.uint64(0xFFFF)}
            own = {k: v[order] for k, v in own.items()}
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            home = (task + n) % blocks  # the block that passes on what concerns the whole piece
            pa.default_memory_pool().release_unused()
            yield _batch([_row({k: v[a:b] for k, v in own.items()}, entry, i, task + n, head if i == home else None)
                          for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a or i == home], entry, "block")

    def find(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        x = unpack(table, entry)
        if short:
            first = np.uint64(table.column("block")[0].as_py() & 0xFFFF) << np.uint64(48)
            x["keys"] = first | x.pop("middles").astype(np.uint64) << np.uint64(16) | x.pop("ends")
        senders = table.column("other").to_numpy()
        sizes = np.array([len(v.as_buffer()) // 8 for v in table.column("places")], dtype=np.int64)
        order = np.argsort(x["keys"], kind="stable")
        keys = x["keys"][order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
        counts = np.diff(np.append(starts, len(keys)))
        order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
        if with_ids:
            first = np.minimum.reduceat(x["ids"][order], np.cumsum(counts) - counts) if len(order) else order
            more = {"first_ids": np.repeat(first, counts)}
        else:
            more = {"commonness": np.repeat(np.minimum(255, 8 * np.log2(counts)).astype(np.uint8), counts)}
        back = np.argsort(order)
        order = order[back]
        found = {k: v[order] for k, v in x.items()} | {k: v[back] for k, v in more.items()}
        cuts = np.searchsorted(order, np.append(0, np.cumsum(sizes)))
        heads = table.column("head").to_pylist()
        out = [_row({k: v[a:b] for k, v in found.items()}, answer, int(senders[i]), 0, heads[i])
               for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a or heads[i] is not None]
        if not out:
            return pa.table({k: pa.array([], pa.binary()) for k in ("head", *answer)} | {k: pa.array([], pa.int64()) for k in ("piece", "other")}).select(
                ["piece", "other", "head", *answer])
        return pa.Table.from_batches([_batch(out, answer, "piece")])

    def gather(table: pa.Table) -> pa.Table:
        x = unpack(table, answer)
        order = np.lexsort((x["places"], x["ids"])) if with_ids else np.argsort(x["places"], kind="stable")
        head = next(v for v in table.column("head").to_pylist() if v is not None)
        return finish({k: v[order] for k, v in x.items()}, head)

    packed = rows.mapInArrow(pack, _schema(entry, "block"))
    found = packed.groupBy("block").applyInArrow(find, _schema(answer, "piece"))
    return found.groupBy("piece").applyInArrow(gather, schema)

