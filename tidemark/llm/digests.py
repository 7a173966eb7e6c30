"""Digests of long ordered lists, read as a stream so that no list has to fit into memory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def _digest(separator: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            keys, digests = [], []
            for now, value in zip(batch["key"].to_pylist(), batch["value"]):
                if state is None or now != key:
                    if state is not None:
                        keys.append(key)
                        digests.append(state.hexdigest())
                    key, state = now, hashlib.sha256()
                else:
                    state.update(separator)
                state.update(value.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["key"].type), pa.array(digests, pa.string())], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch["key"].type), pa.array([state.hexdigest()])], ["key", "sha256"])
    return run


def joined_digests(rows: DataFrame, key: str, order: list[str], value: Column, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lower-case hex) of its values in ``order``, joined by ``separator``; values are never NULL."""
    kind = rows.schema[key].dataType.simpleString()
    return (rows.select(rows[key].alias("key"), *order, value.alias("value")).repartition("key").sortWithinPartitions("key", *order)
            .select("key", "value").mapInArrow(_digest(separator.encode()), f"key {kind}, sha256 string").withColumnRenamed("key", key))
