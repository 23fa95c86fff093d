"""Plain-Python, load-by-load reference implementations used by the tests.

They follow the rules literally (apply one load after another) and are only
fit for small inputs; the library computes the same results in one pass.
"""

from __future__ import annotations

import hashlib

SENTINEL = "_dbt_utils_surrogate_key_null_"


def md5_key(*values) -> str:
    return hashlib.md5("-".join(SENTINEL if v is None else str(v) for v in values).encode()).hexdigest()


def nulls_first(values):
    return tuple((v is not None, v) for v in values)


def sequential_history(rows: list[dict], key, tracked, load="_loaded_at"):
    """Apply loads in order; returns {(key, valid_from): (row, valid_to)}."""
    by_load: dict = {}
    for r in rows:
        by_load.setdefault(r[load], []).append(r)
    open_v: dict = {}
    versions: dict = {}
    for stamp in sorted(by_load):
        per_key: dict = {}
        for r in by_load[stamp]:
            per_key.setdefault(key(r), []).append(r)
        for k, candidates in per_key.items():
            cols = list(candidates[0])
            r = min(candidates, key=lambda x: nulls_first([x[c] for c in cols]))
            cur = open_v.get(k)
            if cur is None or any(cur[c] != r[c] for c in tracked):
                if cur is not None:
                    versions[(k, cur[load])] = (cur, stamp)
                open_v[k] = r
                versions[(k, stamp)] = (r, None)
    return versions


def sequential_fact(runs: list[dict], key: str, event: str, run="_run", lookback=None):
    """Apply runs in order with a strict mark and keyed upsert; returns rows."""
    by_run: dict = {}
    for r in runs:
        by_run.setdefault(r[run], []).append({c: v for c, v in r.items() if c != run})
    target: list[dict] = []
    for stamp in sorted(by_run):
        rows = by_run[stamp]
        if not target:
            target = list(rows)
            continue
        marks = [t[event] for t in target if t[event] is not None]
        if not marks:
            continue
        mark = max(marks) - lookback if lookback else max(marks)
        kept = [r for r in rows if r[event] is not None and r[event] > mark]
        per_key: dict = {}
        for r in kept:
            per_key.setdefault(r[key], []).append(r)
        for k, candidates in per_key.items():
            cols = list(candidates[0])
            # Preferred row: greatest event value, then all columns ascending.
            winner = min(candidates, key=lambda x: (-_ord(x[event]), nulls_first([x[c] for c in cols])))
            hits = [i for i, t in enumerate(target) if t[key] == k]
            if hits:
                for i in hits:
                    target[i] = dict(winner)
            else:
                target.append(dict(winner))
    return target


def _ord(v):
    if v is None:
        return float("-inf")
    if hasattr(v, "timestamp"):
        return v.timestamp()
    return v.toordinal()
