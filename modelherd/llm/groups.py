"""Small sorted groups read several at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the frames of a partition sorted by ``keys`` so that none cuts a group.

    Holds one incoming frame and the group at its end, so groups must have a bounded size.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        changed = (frame[keys].to_numpy()[-1] != frame[keys].to_numpy()).any(axis=1)
        cut = len(frame) - int(changed[::-1].argmax()) if changed.any() else 0
        if cut or held and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any():
            if not cut:  # the held group ended with the frame before
                yield pd.concat(held, ignore_index=True)
                held = [frame]
                continue
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = [frame.iloc[cut:]]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)
