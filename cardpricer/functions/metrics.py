"""Error metrics as aggregate expressions, so every model and group is scored in one pass.

``y`` is the true dollar price and ``p`` the predicted one. MAPE divides by
``max(|y|, eps)`` with eps the float64 machine epsilon, so a zero true price
gives a huge but finite term instead of a division error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 2.220446049250313e-16

# Price bands of the error report: bulk below $1, mid from $1 to $50, high end
# above $100. Prices above $50 up to $100 belong to no band.
BAND_BOUNDS = {"bulk": (None, 1.0), "mid": (1.0, 50.0), "high_end": (100.0, None)}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ape(y, p) -> Column:
    """Absolute percentage error of one row (as a fraction)."""
    return F.abs(_c(y) - _c(p)) / F.greatest(F.abs(_c(y)), F.lit(EPS))


def in_band(y, band: str) -> Column:
    y = _c(y)
    if band == "bulk":
        return y < 1
    if band == "mid":
        return (y >= 1) & (y <= 50)
    if band == "high_end":
        return y > 100
    raise ValueError(f"unknown band {band}")


def error_aggregates(y="y", p="p", usable: Column | None = None, bands: bool = True) -> list[Column]:
    """n, rmse, mape and, optionally, per-band MAPE and counts over usable rows.

    Rows where ``usable`` is false (by default: null prediction) take no part;
    a group without usable rows gets n 0 and null metrics.
    """
    y, p = _c(y), _c(p)
    ok = usable if usable is not None else p.isNotNull()
    err2 = F.pow(y - p, 2)
    out = [
        F.count_if(ok).alias("n"),
        F.sqrt(F.avg(F.when(ok, err2))).alias("rmse"),
        F.avg(F.when(ok, ape(y, p))).alias("mape"),
    ]
    if bands:
        for b in ("bulk", "mid", "high_end"):
            out.append(F.avg(F.when(ok & in_band(y, b), ape(y, p))).alias(f"mape_{b}"))
        for b in ("bulk", "mid", "high_end"):
            out.append(F.count_if(ok & in_band(y, b)).alias(f"n_{b}"))
    return out


def squared_log_error(y, p) -> Column:
    """``(ln(1 + p) - ln(1 + y))^2`` for rows with ``p > -1`` and ``y > -1``."""
    return F.pow(F.log1p(_c(p)) - F.log1p(_c(y)), 2)
