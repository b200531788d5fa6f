"""The 27-column indicator frame, for every symbol and every parameter preset at once.

Window frame bounds must be literals, so the (small, fixed) preset table is
collected once to build the plan: each preset contributes its own window
columns side by side over one partitioning by symbol and one sort by date, and
the rows are then unpivoted to one row per preset with ``inline``. Equal frames
are shared between presets. Chained indicators (a %D is an average of %K
averages) are built level by level; all levels reuse the same exchange and sort.

Means of prices and of rounded figures are computed over exact integers (cents
or tenths), so the rounding of a mean to the grid never depends on the order in
which rows were summed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Presets whose columns are built in one pass; more presets are processed in
# groups of this size and the results unioned, so the width of a row stays bounded.
PRESET_GROUP = 8
# Upper bound on the number of presets collected to the driver to build window frames.
MAX_PRESETS = 4096

PRESET_LENGTHS = ["sma_s", "sma_l", "breakout_h", "breakout_l", "sto_fast", "sto_slow"]


@dataclass(frozen=True)
class Preset:
    """One named parameter set of the screen."""

    preset: str
    value: float
    price_min: float
    price_max: float
    sma_s: int
    sma_l: int
    breakout_h: int
    breakout_l: int
    sto_fast: int
    sto_slow: int
    description: str | None = None

    def warmup(self) -> dict[str, int]:
        """Bars needed before each indicator can be non-null."""
        h, l = self.breakout_h, self.breakout_l
        f, s = self.sto_fast, self.sto_slow
        return {
            "value_m": 1, "chg_d_pct": 2, "chg_w_pct": 6, "chg_m_pct": 21,
            "sto_k": f + s - 1, "sto_d": f + 2 * s - 2,
            "volume_sma_s": 2, "volume_sma_l": 21, "volume_break_h": 5,
            "breakout_l": l, "breakout_h": h, "breakout_m": max(h, l),
            "breakout_mh": max(h, l), "breakout_ml": max(h, l),
            "sma_s": self.sma_s, "sma_l": self.sma_l,
            "gain": l, "loss": l, "gl_ratio": 2 * l - 1, "gl_ratio_slow": 2 * l + 1,
            "drawdown_pct": h, "nday_drawdown_pct": h + min(h, 30) - 1,
            "nday_range_pct": l, "atr_pct": l + h - 1,
        }


def load_presets(presets: DataFrame, max_presets: int = MAX_PRESETS) -> list[Preset]:
    """Collect the preset dimension (a handful of rows) in name order.

    The table is a fixed configuration dimension; its size is checked before it
    is brought to the driver.
    """
    cols = ["preset", "value", "price_min", "price_max", *PRESET_LENGTHS, "description"]
    rows = presets.select(*cols).orderBy("preset").limit(max_presets + 1).collect()
    if len(rows) > max_presets:
        raise ValueError(f"more than {max_presets} presets; split the preset table")
    return [
        Preset(
            preset=r["preset"], value=float(r["value"]), price_min=float(r["price_min"]),
            price_max=float(r["price_max"]), sma_s=int(r["sma_s"]), sma_l=int(r["sma_l"]),
            breakout_h=int(r["breakout_h"]), breakout_l=int(r["breakout_l"]),
            sto_fast=int(r["sto_fast"]), sto_slow=int(r["sto_slow"]), description=r["description"],
        )
        for r in rows
    ]


def _q(name: str) -> str:
    return f"`{name}`"


def _p(name: str, i: int) -> str:
    return f"{name}__{i}"


def _lit(value) -> str:
    """A SQL literal for a preset setting."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _r(expr: str, places: int) -> str:
    """Half-even rounding of the computed value at ``places`` decimals."""
    scale = f"{float(10 ** places)!r}D"
    return f"(rint(({expr}) * {scale}) / {scale})"


class _Level:
    """Window columns of one dependency level, as SQL expressions, de-duplicated by name.

    Expressions are strings so that a level is added with one ``selectExpr``.
    """

    def __init__(self, partition_cols: tuple[str, ...]):
        self.part = ", ".join(_q(c) for c in partition_cols)
        self.cols: dict[str, str] = {}

    def frame(self, n: int) -> str:
        return f"(PARTITION BY {self.part} ORDER BY `date` ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    def ordered(self) -> str:
        return f"(PARTITION BY {self.part} ORDER BY `date`)"

    def whole(self) -> str:
        return f"(PARTITION BY {self.part})"

    def add(self, name: str, expr: str) -> str:
        self.cols.setdefault(name, f"{expr} AS {_q(name)}")
        return name

    def roll(self, fn: str, src: str, n: int, name: str | None = None) -> str:
        w = self.frame(n)
        expr = f"CASE WHEN count({_q(src)}) OVER {w} = {n} THEN {fn}({_q(src)}) OVER {w} END"
        return self.add(name or f"_{fn}_{src}_{n}", expr)

    def units(self, src: str, n: int, scale: int, name: str | None = None) -> str:
        """Sum over the last ``n`` rows of ``src`` on a 1/scale grid (null unless all present)."""
        w = self.frame(n)
        units = f"CAST(rint({_q(src)} * {float(scale)!r}D) AS BIGINT)"
        expr = f"CASE WHEN count({_q(src)}) OVER {w} = {n} THEN sum({units}) OVER {w} END"
        return self.add(name or f"_units{scale}_{src}_{n}", expr)

    def lag(self, src: str, k: int, name: str | None = None) -> str:
        return self.add(name or f"_lag_{src}_{k}", f"lag({_q(src)}, {k}) OVER {self.ordered()}")

    def apply(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *self.cols.values()) if self.cols else df


def _half_even_mean(total: str, n: int, scale: int) -> str:
    """``total / n`` rounded half to even on the 1/scale grid, for integer ``total``."""
    t = _q(total)
    q = f"(({t} - pmod({t}, {n})) div {n})"
    twice = f"(2 * pmod({t}, {n}))"
    up = f"({twice} > {n} OR ({twice} = {n} AND pmod({q}, 2) = 1))"
    return f"(CAST(CASE WHEN {up} THEN {q} + 1 ELSE {q} END AS DOUBLE) / {float(scale)!r}D)"


def _project(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr("*", *[f"{e} AS {_q(n)}" for n, e in exprs.items()])


def indicator_frame_wide(
    bars: DataFrame,
    presets: list[Preset],
    partition_cols: tuple[str, ...] = ("quote",),
    whole_stats: bool = True,
    stats_window: int | None = None,
) -> DataFrame:
    """Indicators of every preset side by side (columns suffixed ``__<i>``).

    ``bars`` has the bar columns plus the partition columns; windows see only
    the rows of a partition. With ``whole_stats`` the series statistics span
    the whole partition; with ``stats_window = n`` they span the trailing ``n``
    rows instead (the walk-forward view of an ``n``-bar slice).
    """
    df = _project(bars, {
        "value_m": _r("`volume` / 1000000.0D * `close`", 2),
        "_range_pct": "(100.0D * try_divide(`high` - `low`, `high`))",
    })

    # Level 1: windows over stored columns.
    l1 = _Level(partition_cols)
    for k in (1, 5, 20):
        l1.lag("close", k)
    l1.roll("avg", "volume", 2)
    l1.roll("max", "volume", 5)
    for p in presets:
        l1.roll("min", "low", p.sto_fast)
        l1.roll("max", "high", p.sto_fast)
        l1.roll("max", "high", p.breakout_h)
        l1.roll("min", "low", p.breakout_l)
        l1.roll("max", "high", p.breakout_l)
        l1.units("close", p.sma_s, 100)
        l1.units("close", p.sma_l, 100)
        l1.roll("max", "_range_pct", p.breakout_l)
    df = l1.apply(df)

    # Projections on level 1.
    proj: dict[str, str] = {}
    for k, name in ((1, "chg_d_pct"), (5, "chg_w_pct"), (20, "chg_m_pct")):
        lag = _q(f"_lag_close_{k}")
        proj[name] = _r(f"try_divide(`close` - {lag}, {lag}) * 100.0D", 2)
    proj["volume_sma_s"] = "`_avg_volume_2`"
    proj["volume_break_h"] = "`_max_volume_5`"
    for i, p in enumerate(presets):
        lo, hi = _q(f"_min_low_{p.sto_fast}"), _q(f"_max_high_{p.sto_fast}")
        bh, bl = _q(f"_max_high_{p.breakout_h}"), _q(f"_min_low_{p.breakout_l}")
        bm = _r(f"({bl} + {bh}) * 0.5D", 2)
        proj[_p("_raw", i)] = f"try_divide(100.0D * (`close` - {lo}), {hi} - {lo})"
        proj[_p("breakout_h", i)] = bh
        proj[_p("breakout_l", i)] = bl
        proj[_p("breakout_m", i)] = bm
        proj[_p("breakout_mh", i)] = f"(({bm} + {bh}) * 0.5D)"
        proj[_p("breakout_ml", i)] = f"(({bl} + {bm}) * 0.5D)"
        proj[_p("sma_s", i)] = _half_even_mean(f"_units100_close_{p.sma_s}", p.sma_s, 100)
        proj[_p("sma_l", i)] = _half_even_mean(f"_units100_close_{p.sma_l}", p.sma_l, 100)
        proj[_p("_g", i)] = f"(try_divide(`close`, {bl}) - 1.0D)"
        proj[_p("_s", i)] = f"(1.0D - try_divide(`close`, {_q(f'_max_high_{p.breakout_l}')}))"
        proj[_p("drawdown_pct", i)] = f"(100.0D * try_divide({bh} - `low`, {bh}))"
        proj[_p("nday_range_pct", i)] = _r(_q(f"_max__range_pct_{p.breakout_l}"), 1)
    df = _project(df, proj)

    # Level 2: windows over level-1 results.
    l2 = _Level(partition_cols)
    l2.roll("avg", "volume_sma_s", 20, "volume_sma_l")
    l2.lag("volume_break_h", 1, "prev_volume_break_h")
    for i, p in enumerate(presets):
        l2.roll("avg", _p("_raw", i), p.sto_slow, _p("_k", i))
        l2.roll("avg", _p("_g", i), p.breakout_l, _p("_avg_g", i))
        l2.roll("avg", _p("_s", i), p.breakout_l, _p("_avg_s", i))
        l2.roll("max", _p("drawdown_pct", i), min(p.breakout_h, 30), _p("_ndd", i))
        l2.units(_p("nday_range_pct", i), p.breakout_h, 10, _p("_atr_units", i))
    df = l2.apply(df)

    proj = {}
    for i, p in enumerate(presets):
        a, b = _q(_p("_avg_g", i)), _q(_p("_avg_s", i))
        proj[_p("gl_ratio", i)] = (
            f"CASE WHEN {b} = 0.0D THEN (CASE WHEN {a} <> 0.0D THEN 0.0D END) ELSE {_r(f'try_divide({a}, {b})', 2)} END"
        )
        proj[_p("gain", i)] = _r(_q(_p("_g", i)), 6)
        proj[_p("loss", i)] = _r(_q(_p("_s", i)), 6)
        proj[_p("sto_k", i)] = _r(_q(_p("_k", i)), 2)
        proj[_p("nday_drawdown_pct", i)] = _r(_q(_p("_ndd", i)), 1)
        proj[_p("atr_pct", i)] = _half_even_mean(_p("_atr_units", i), p.breakout_h, 10)
    df = _project(df, proj)

    # Level 3: smoothing of level-2 results.
    l3 = _Level(partition_cols)
    for i, p in enumerate(presets):
        l3.roll("avg", _p("_k", i), p.sto_slow, _p("_d", i))
        l3.units(_p("gl_ratio", i), 3, 100, _p("_gl_units3", i))
    df = l3.apply(df)

    proj = {}
    for i, _ in enumerate(presets):
        proj[_p("sto_d", i)] = _r(_q(_p("_d", i)), 2)
        # the exact sum of three hundredths over 300: the mean as the nearest double
        proj[_p("gl_ratio_slow", i)] = f"(CAST({_q(_p('_gl_units3', i))} AS DOUBLE) / 300.0D)"
    df = _project(df, proj)

    if not (whole_stats or stats_window is not None):
        return df
    # Series statistics: over the whole partition, or over the trailing
    # ``stats_window`` rows seen as a snapshot of their own. In such a snapshot
    # the ratio and the drawdown exist only after their warm-up, so their
    # statistics span the rows after it (null when the warm-up fills the window).
    stats = _Level(partition_cols)
    w = stats.whole() if stats_window is None else stats.frame(stats_window)
    stats.add("volume_avg", f"avg(`volume`) OVER {w}")
    stats.add("n_bars", f"CAST(count(1) OVER {w} AS INT)")
    stats.add("_n_close", f"count(`close`) OVER {w}")
    stats.add("_close_units", f"sum(CAST(rint(`close` * 100.0D) AS BIGINT)) OVER {w}")
    for i, p in enumerate(presets):
        gl, dd = _q(_p("gl_ratio", i)), _q(_p("drawdown_pct", i))
        if stats_window is None:
            stats.add(_p("gl_ratio_avg", i), f"avg({gl}) OVER {w}")
            stats.add(_p("max_drawdown_pct", i), _r(f"max({dd}) OVER {w}", 2))
            continue
        gl_span = stats_window - (p.warmup()["gl_ratio"] - 1)
        dd_span = stats_window - (p.warmup()["drawdown_pct"] - 1)
        gl_avg = f"avg({gl}) OVER {stats.frame(gl_span)}" if gl_span > 0 else "CAST(NULL AS DOUBLE)"
        dd_max = _r(f"max({dd}) OVER {stats.frame(dd_span)}", 2) if dd_span > 0 else "CAST(NULL AS DOUBLE)"
        stats.add(_p("gl_ratio_avg", i), gl_avg)
        stats.add(_p("max_drawdown_pct", i), dd_max)
    df = stats.apply(df)
    return _project(df, {
        "close_avg": "CASE WHEN `_n_close` > 0 THEN CAST(`_close_units` AS DOUBLE) / (CAST(`_n_close` AS DOUBLE) * 100.0D) END"
    })


PER_PRESET = [
    "sto_k", "sto_d", "breakout_l", "breakout_h", "breakout_m", "breakout_mh", "breakout_ml",
    "sma_s", "sma_l", "gain", "loss", "gl_ratio", "gl_ratio_slow", "gl_ratio_avg",
    "drawdown_pct", "max_drawdown_pct", "nday_drawdown_pct", "nday_range_pct", "atr_pct",
]
SHARED = [
    "value_m", "chg_d_pct", "chg_w_pct", "chg_m_pct",
    "volume_sma_s", "volume_sma_l", "volume_break_h", "volume_avg",
]


def unpivot_presets(
    wide: DataFrame,
    presets: list[Preset],
    keep: list[str],
    per_preset: list[str] = PER_PRESET,
    null_after: int | None = None,
) -> DataFrame:
    """One row per preset from the side-by-side columns, with the preset's settings.

    With ``null_after = n``, an indicator whose warm-up needs more than ``n``
    bars is null (it cannot be computed inside an ``n``-bar slice).
    """
    structs = []
    for i, p in enumerate(presets):
        warm = p.warmup()
        fields = [
            ("preset", _lit(p.preset)), ("p_value", _lit(p.value)),
            ("p_price_min", _lit(p.price_min)), ("p_price_max", _lit(p.price_max)),
        ]
        fields += [(f"p_{n}", _lit(getattr(p, n))) for n in PRESET_LENGTHS]
        for name in per_preset:
            if null_after is not None and warm.get(name, 0) > null_after:
                fields.append((name, "CAST(NULL AS DOUBLE)"))
            else:
                fields.append((name, _q(_p(name, i))))
        structs.append("named_struct(" + ", ".join(f"'{n}', {e}" for n, e in fields) + ")")
    return wide.selectExpr(*[_q(c) for c in keep], f"inline(array({', '.join(structs)}))")


def indicators_long(
    bars: DataFrame,
    presets: list[Preset],
    partition_cols: tuple[str, ...] = ("quote",),
    keep_extra: tuple[str, ...] = (),
    per_preset: list[str] = PER_PRESET,
    shared: list[str] = SHARED,
    whole_stats: bool = True,
    stats_window: int | None = None,
    null_after: int | None = None,
) -> DataFrame:
    """Long indicator frame: one row per preset and bar, the 27 indicators plus
    ``close_avg``, ``n_bars``, ``prev_volume_break_h`` and the preset's settings
    (``p_*`` columns). ``per_preset`` and ``shared`` narrow the indicators carried.

    Presets are processed in groups of ``PRESET_GROUP`` and unioned.
    """
    base = list(bars.columns)
    stats = ["close_avg", "n_bars"] if (whole_stats or stats_window is not None) else []
    out = None
    for start in range(0, len(presets), PRESET_GROUP):
        group = presets[start:start + PRESET_GROUP]
        wide = indicator_frame_wide(bars, group, partition_cols, whole_stats, stats_window)
        keep = base + [c for c in shared if c not in base] + stats + ["prev_volume_break_h", *keep_extra]
        if not (whole_stats or stats_window is not None):
            per = [c for c in per_preset if c not in ("gl_ratio_avg", "max_drawdown_pct")]
            keep = [c for c in keep if c != "volume_avg"]
        else:
            per = per_preset
        part = unpivot_presets(wide, group, keep, per, null_after)
        out = part if out is None else out.unionByName(part)
    return out
