"""The physical plan of a DataFrame as text, for plan-shape checks."""

from __future__ import annotations

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
