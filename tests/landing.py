"""Test folders of tables where chosen tables are split into several part files, as landed files are."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

TABLES = ["observations", "incoming", "runs", "versions", "coefficients", "routes", "monitor_settings", "requests"]


def _order(table, seed: int, order_by: str | None) -> np.ndarray:
    if order_by:
        return np.argsort(table.column(order_by).to_numpy(), kind="stable")
    return np.random.default_rng(seed).permutation(table.num_rows)


def landing_folder(src: str, dst: str, parts: dict[str, int], seed: int = 7, keep: dict[str, int] | None = None,
                   order_by: str | None = None) -> str:
    """Copy the tables of ``src`` to ``dst``; each table in ``parts`` becomes a folder of that many
    part files holding its rows in a shuffled order (or ordered by ``order_by``). ``keep`` writes
    only the first k parts of a table, so the rest can land later with :func:`land_rest`."""
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t not in parts:
            pq.write_table(table, f"{dst}/{t}.parquet")
            continue
        chunks = np.array_split(_order(table, seed, order_by), parts[t])
        os.makedirs(f"{dst}/{t}.parquet", exist_ok=True)
        limit = (keep or {}).get(t, parts[t])
        for i, idx in enumerate(chunks[:limit]):
            pq.write_table(table.take(idx), f"{dst}/{t}.parquet/part-{i:04d}.parquet")
    return dst


def land_rest(src: str, dst: str, table: str, parts: int, seed: int = 7, order_by: str | None = None) -> None:
    """Write the part files of ``table`` that :func:`landing_folder` held back."""
    t = pq.read_table(f"{src}/{table}.parquet")
    for i, idx in enumerate(np.array_split(_order(t, seed, order_by), parts)):
        path = f"{dst}/{table}.parquet/part-{i:04d}.parquet"
        if not os.path.exists(path):
            pq.write_table(t.take(idx), path)
