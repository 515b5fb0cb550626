"""Exact order statistics without gathering a column in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer. Here an approximate quantile sketch first brackets the wanted rank,
counts fix the rank inside the bracket, and the bracket shrinks by the
sketch's accuracy on every pass. Only a bracket of at most
``collect_limit`` values is ever brought to the driver, however large the
column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
COLLECT_LIMIT = 20_000


def _in(col: str, lo, hi):
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def order_statistics(df: DataFrame, targets: Mapping[str, Sequence[int]],
                     accuracy: int = ACCURACY, collect_limit: int = COLLECT_LIMIT) -> dict[tuple[str, int], float]:
    """The k-th smallest (0-based) non-null value of each column for each requested k."""
    state = {}
    counts = df.agg(*[F.count(c).alias(c) for c in targets]).first().asDict()
    for c, ks in targets.items():
        for k in ks:
            if 0 <= k < counts[c]:
                state[(c, k)] = {"lo": None, "hi": None, "below": 0, "m": counts[c]}
    result: dict[tuple[str, int], float] = {}
    while state:
        # Resolve targets whose bracket is small or a single value.
        small = {t: s for t, s in state.items()
                 if s["m"] <= collect_limit or (s["lo"] is not None and s["lo"] == s["hi"])}
        for t, s in small.items():
            if s["lo"] is not None and s["lo"] == s["hi"]:
                result[t] = float(s["lo"])
        fetch = {t: s for t, s in small.items() if t not in result}
        if fetch:
            # Distinct values with their multiplicity, once per (column, bracket).
            brackets: dict[tuple, list] = {}
            for (c, k), s in fetch.items():
                brackets.setdefault((c, s["lo"], s["hi"]), []).append((k, s))
            parts = [df.where(_in(c, lo, hi)).select(F.lit(i).alias("_g"), F.col(c).cast("double").alias("_v"))
                     for i, (c, lo, hi) in enumerate(brackets)]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            values: dict[int, list[tuple[float, int]]] = {}
            for row in union.groupBy("_g", "_v").count().collect():
                values.setdefault(row["_g"], []).append((row["_v"], row["count"]))
            for i, ((c, _, _), members) in enumerate(brackets.items()):
                ordered = sorted(values.get(i, []))
                for k, s in members:
                    r = k - s["below"]
                    for v, n in ordered:
                        if r < n:
                            result[(c, k)] = v
                            break
                        r -= n
        for t in small:
            state.pop(t)
        if not state:
            break
        # Narrow the remaining brackets with one sketch pass and one count pass.
        # One sketch per (column, bracket), asked for every probability it must answer.
        groups: dict[tuple, list] = {}
        for (c, k), s in state.items():
            r, m = k - s["below"], s["m"]
            slack = 2.0 * m / accuracy
            probs = (max(0.0, (r - slack) / m), min(1.0, (r + 1 + slack) / m))
            groups.setdefault((c, s["lo"], s["hi"]), []).append((s, probs))
        aggs = []
        for i, ((c, lo, hi), members) in enumerate(groups.items()):
            ps = [p for _, probs in members for p in probs]
            inside = F.when(_in(c, lo, hi), F.col(c))
            aggs.append(F.percentile_approx(inside, ps, accuracy).alias(f"_q{i}"))
        row = df.agg(*aggs).first()
        for i, members in enumerate(groups.values()):
            values = row[f"_q{i}"]
            for j, (s, _) in enumerate(members):
                s["new"] = (values[2 * j], values[2 * j + 1])
        cnt = []
        for i, ((c, k), s) in enumerate(state.items()):
            new_lo, new_hi = s["new"]
            cnt.append(F.count_if(_in(c, s["lo"], s["hi"]) & (F.col(c) < F.lit(new_lo))).alias(f"_b{i}"))
            cnt.append(F.count_if(_in(c, new_lo, new_hi)).alias(f"_m{i}"))
            cnt += [F.count_if(F.col(c) == F.lit(end)).alias(f"_{side}{i}") for side, end in (("l", new_lo), ("h", new_hi))]
            cnt += [F.min(F.when((F.col(c) > F.lit(new_lo)) & (F.col(c) < F.lit(new_hi)), F.col(c))).alias(f"_n{i}"),
                    F.max(F.when((F.col(c) > F.lit(new_lo)) & (F.col(c) < F.lit(new_hi)), F.col(c))).alias(f"_x{i}")]
        row = df.agg(*cnt).first()
        for i, ((_, k), s) in enumerate(state.items()):
            s["below"] += row[f"_b{i}"]
            s["lo"], s["hi"] = s.pop("new")
            s["m"] = row[f"_m{i}"]
            # Values repeated at the ends can hold a bracket open: settle on an end, or go on strictly between them.
            rank, at_lo, at_hi = k - s["below"], row[f"_l{i}"], row[f"_h{i}"]
            if rank < at_lo:
                s["hi"] = s["lo"]
            elif rank >= s["m"] - at_hi:
                s["lo"] = s["hi"]
            else:
                s["lo"], s["hi"] = row[f"_n{i}"], row[f"_x{i}"]
                s["below"] += at_lo
                s["m"] -= at_lo + at_hi
    return result


def interpolated_quantiles(df: DataFrame, probs: Mapping[str, Sequence[float]],
                           counts: Mapping[str, int], **kw) -> dict[tuple[str, float], float | None]:
    """Quantiles interpolating linearly at position p * (n - 1) of the sorted values."""
    targets: dict[str, set[int]] = {}
    for c, ps in probs.items():
        n = counts[c]
        for p in ps:
            if n > 0:
                pos = p * (n - 1)
                targets.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    stats = order_statistics(df, {c: sorted(ks) for c, ks in targets.items()}, **kw) if targets else {}
    out: dict[tuple[str, float], float | None] = {}
    for c, ps in probs.items():
        n = counts[c]
        for p in ps:
            if n == 0:
                out[(c, p)] = None
                continue
            pos = p * (n - 1)
            lo, hi = stats[(c, math.floor(pos))], stats[(c, math.ceil(pos))]
            out[(c, p)] = lo + (pos - math.floor(pos)) * (hi - lo)
    return out
