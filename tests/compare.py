"""Order-insensitive comparison of two pandas frames with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return repr([None if x is None or (isinstance(x, float) and math.isnan(x)) else round(float(x), 9) for x in items])
    if isinstance(v, pd.Timestamp):
        return str(v)[:10] if v == v.normalize() else str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            continue
        out[c] = out[c].map(_cell).astype(object)
    return out


def frame_difference(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both frames hold the same multiset of rows, else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    if len(got) == 0:
        return None
    got, want = _normalise(got), _normalise(want)
    num = [c for c in got.columns if got[c].dtype.kind == "f" or want[c].dtype.kind == "f"]
    other = [c for c in got.columns if c not in num]

    def ordered(df):
        keys = df[other].astype(str)
        vals = df[num].astype(float).round(6).astype(str) if num else pd.DataFrame(index=df.index)
        order = pd.concat([keys, vals], axis=1).apply(lambda r: "\x1f".join(r), axis=1).sort_values().index
        return df.loc[order].reset_index(drop=True)

    g, w = ordered(got), ordered(want)
    for c in other:
        a = g[c].astype(str)
        b = w[c].astype(str)
        bad = a != b
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            return f"{c}: {g.iloc[i].to_dict()} != {w.iloc[i].to_dict()} ({int(bad.sum())} rows)"
    for c in num:
        a = g[c].astype(float).to_numpy()
        b = w[c].astype(float).to_numpy()
        same = (np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= tol * np.maximum(1.0, np.abs(b)))
        if not same.all():
            i = int(np.argmax(~same))
            return f"{c}: {g.iloc[i].to_dict()} != {w.iloc[i].to_dict()} ({int((~same).sum())} rows)"
    return None
