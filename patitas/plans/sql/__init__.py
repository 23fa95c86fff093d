"""DuckDB SQL stating what some reports return, used to test the Spark jobs.

Each ``<report>.sql`` reads the raw tables as views of the same names. A
``{{name}}`` placeholder stands for the SQL of another report.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)


# Building blocks included by reports, not reports themselves.
FRAGMENTS = {"animal_biology_base", "users_history"}


def available() -> dict[str, str]:
    return {
        f[:-4]: load(f[:-4]) for f in sorted(os.listdir(HERE)) if f.endswith(".sql") and f[:-4] not in FRAGMENTS
    }
