"""Data profiles of a raw table as tidy DataFrames.

Most profiles start from one pre-aggregation, :func:`value_counts`: the
table is unpivoted to (column, value) and counted.  The partial aggregate
runs before the shuffle, so what crosses the network is one row per
distinct value and column, not one per table row.  Histograms, frequent and
extreme values and per-column statistics are then small aggregations over
those counts.  Global minima and maxima enter later steps as scalar
subqueries, never as joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import checkpoint_dir

# Profiled columns of the raw hourly counts, in table order.
NUMERIC_COLUMNS = ("year", "mdate", "time", "sensor_id", "hourly_counts")
TEXT_COLUMNS = ("date_time", "month", "day", "sensor_name")
CATEGORY_COLUMNS = ("month", "day", "sensor_name")


def _position(cols: Sequence[str]):
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name")).cast("int")


def value_counts(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    """(column_name, value, count) for every column and distinct value, null included."""
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
    long = cast.unpivot([], list(cols), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def fingerprint(cols: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row; equal rows have equal ones, and other rows hardly ever."""
    missing = F.array(*[F.col(c).isNull() for c in cols])
    return [F.xxhash64(missing, *cols), F.xxhash64(F.lit(1), *reversed(cols), missing)]


def overview(df: DataFrame, table_name: str, unique_key: Sequence[str] | None = None) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of one table.

    Duplicates are rows equal in every column (nulls equal to nulls).  When
    the table promises that rows equal in ``unique_key`` are copies, the
    distinct count runs over that key alone, which shuffles far less.  Otherwise
    rows are grouped by a fingerprint, and compared in full where one occurs twice.
    """
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    if unique_key:
        per_row = df.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("m"))
    else:
        prints = [h.alias(f"print_{i}") for i, h in enumerate(fingerprint(cols))]
        met = df.select(*prints, nulls.alias("m")).groupBy("print_0", "print_1").agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"))
        again = df.select(*prints, *cols).join(met.where("n > 1").select("print_0", "print_1"), ["print_0", "print_1"], "left_semi")
        full = again.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("m")).select("n", "m")
        per_row = met.where("n = 1").select("n", "m").unionByName(full)
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("missing_cells"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        F.lit(len(cols)).cast("int").alias("n_columns"),
        "missing_cells",
        (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_rows"),
    )


def overview_with_missing(df: DataFrame, table_name: str, unique_key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`overview` and :func:`missing_counts` of one table from a single pass.

    Per-column null counts ride along in the aggregation that counts
    distinct rows, so the table is scanned once for both profiles.  The
    one-row result is checkpointed, so the two outputs do not re-run it.
    """
    cols = df.columns
    nulls = [F.col(c).isNull().cast("long") for c in cols]
    keys = list(unique_key) if unique_key else cols
    per_row = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(x).alias(f"__m{i}") for i, x in enumerate(nulls)]
    )
    checkpoint_dir(df.sparkSession)
    wide = per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        *[F.coalesce(F.sum(f"__m{i}"), F.lit(0)).cast("long").alias(f"__m{i}") for i in range(len(cols))],
    ).checkpoint(eager=True)
    missing_cells = sum((F.col(f"__m{i}") for i in range(len(cols))), F.lit(0).cast("long"))
    over = wide.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        F.lit(len(cols)).cast("int").alias("n_columns"),
        missing_cells.alias("missing_cells"),
        (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_rows"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"__m{i}").alias("n_missing"),
                (F.col("n_rows") - F.col(f"__m{i}")).alias("n_present"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return over, wide.select(F.inline(rows))


def numeric_summary(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, value_type: str = "bigint", approx: bool = False) -> DataFrame:
    """Distinct, missing, min, max, mean, negatives and zeros per numeric column.

    With ``approx`` the distinct values are estimated within about 2 %, and no value is shuffled.
    """
    if approx:
        return _approx_summary(df, cols, value_type)
    vc = value_counts(df, cols, value_type)
    v, n = F.col("value"), F.col("count")
    present = F.sum(F.when(v.isNotNull(), n))
    return (
        vc.groupBy("column_name")
        .agg(
            F.count(v).alias("n_distinct"),
            F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("n_missing"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            (F.sum(v * n) / present).alias("mean"),
            F.coalesce(F.sum(F.when(v < 0, n)), F.lit(0)).cast("long").alias("n_negative"),
            F.coalesce(F.sum(F.when(v == 0, n)), F.lit(0)).cast("long").alias("n_zero"),
        )
        .withColumn("pos", _position(cols))
        .orderBy("pos")
        .drop("pos")
    )


def _approx_summary(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    rows = []
    for c in cols:
        v = F.col(c).cast(value_type)
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.approx_count_distinct(v, 0.01).alias("n_distinct"),
                F.count_if(v.isNull()).alias("n_missing"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                F.avg(v).alias("mean"),
                F.count_if(v < 0).alias("n_negative"),
                F.count_if(v == 0).alias("n_zero"),
            )
        )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _exact_bin(v, lo, hi, bins: int, value_type: str = "bigint"):
    width = hi - lo
    scaled = (v - lo) * F.lit(bins)
    if value_type == "double":
        return F.when(width == 0, 1).otherwise(F.least(F.floor(scaled / width) + 1, F.lit(bins))).cast("int")
    return (
        F.when(width == 0, F.lit(1))
        .when(v == hi, F.lit(bins))
        .otherwise(F.call_function("div", scaled, width) + 1)
        .cast("int")
    )


def histogram(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, bins: int = 10, value_type: str = "bigint") -> DataFrame:
    """Equal-width histogram per column, empty bins included with count 0.

    ``bin = floor(bins * (v - min) / (max - min)) + 1`` in integer
    arithmetic; the maximum falls in the last bin and a constant column has
    a single bin.  All-null columns produce no rows.  Columns with fractions
    need ``value_type`` double, here and in the profiles below.
    """
    vc = value_counts(df, cols, value_type).where(F.col("value").isNotNull())
    stats = vc.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    counted = (
        vc.join(stats, "column_name")
        .withColumn("bin", _exact_bin(F.col("value"), F.col("lo"), F.col("hi"), bins, value_type))
        .groupBy("column_name", "bin")
        .agg(F.sum("count").alias("count"))
    )
    grid = stats.select(
        "column_name",
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), 1).otherwise(bins))).alias("bin"),
    )
    width = F.col("hi") - F.col("lo")
    return (
        grid.join(counted, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + ((F.col("bin") - 1) * width) / bins).alias("lower"),
            (F.col("lo") + (F.col("bin") * width) / bins).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .withColumn("pos", _position(cols))
        .orderBy("pos", "bin")
        .drop("pos")
    )


#: Values that each task's sketch of frequent ones tracks.
TRACKED = 10_000
#: A value that the sketch leaves out occurs at most in this share of the rows: twice its error, which is 3.5 over its size.
LEFT_OUT = 2 * 3.5 * 0.75 / TRACKED


def common_values(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, k: int = 10, value_type: str = "bigint") -> DataFrame:
    """The ``k`` most frequent non-null values per column (ties: smaller value first).

    Sketches name the candidates and how often any other value can occur.
    Only the candidates are counted, unless the k-th of them is not beyond
    that bound; then all values of the column are.
    """
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
    known = cast.agg(F.count("*").alias("n"), *[F.call_function("approx_top_k", F.col(c), F.lit(TRACKED), F.lit(TRACKED)).alias(f"top_{i}") for i, c in enumerate(cols)])
    checkpoint_dir(df.sparkSession)
    known = known.checkpoint()
    # At most TRACKED values a column.
    named = known.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"top_{i}.item").alias("items")) for i, c in enumerate(cols)])))
    candidates = named.select("column_name", F.explode("items").alias("value")).where("value is not null")
    long = cast.unpivot([], list(cols), "column_name", "value")
    counted = long.join(candidates, ["column_name", "value"], "left_semi").groupBy("column_name", "value").agg(F.count("*").alias("count")).checkpoint()
    n_rows = known.first()["n"]
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    last = counted.withColumn("rank", F.row_number().over(order)).where((F.col("rank") == k) & (F.col("count") > n_rows * LEFT_OUT))
    sure = [r["column_name"] for r in last.select("column_name").collect()]
    rest = [c for c in cols if c not in sure]
    found = counted.where(F.col("column_name").isin(sure))
    if rest:
        found = found.unionByName(value_counts(df, rest, value_type).where(F.col("value").isNotNull()))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        (F.lit(100) * F.col("count") / n_rows).alias("pct"),
    )


def extreme_values(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, k: int = 10, value_type: str = "bigint") -> DataFrame:
    """The ``k`` smallest ('min') and largest ('max') distinct values per column, with counts."""
    vc = value_counts(df, cols, value_type).where(F.col("value").isNotNull())
    sides = []
    for side, order in (("min", F.col("value").asc()), ("max", F.col("value").desc())):
        w = Window.partitionBy("column_name").orderBy(order)
        sides.append(
            vc.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("column_name", F.lit(side).alias("side"), F.col("position").cast("int"), "value", "count")
        )
    return sides[0].unionByName(sides[1])


def categorical_summary(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Distinct and missing counts with percentages per text column (exact text)."""
    vc = value_counts(df, cols, "string")
    v, n = F.col("value"), F.col("count")
    agg = vc.groupBy("column_name").agg(
        F.count(v).alias("n_distinct"),
        F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("n_missing"),
        F.sum(n).alias("n_rows"),
    )
    return agg.select(
        "column_name",
        "n_distinct",
        F.try_divide(F.lit(100) * F.col("n_distinct"), F.col("present").cast("double")).alias("distinct_pct"),
        "n_missing",
        (F.lit(100) * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
    )


def column_summary(df: DataFrame, numeric: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Distinct and missing values of every column, with the range and mean of the numeric ones."""
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    numbers = numeric_summary(df, numeric, "double").drop("n_zero")
    both = numbers.unionByName(categorical_summary(df, texts).select("column_name", "n_distinct", "n_missing"), allowMissingColumns=True)
    return both.select(
        "column_name",
        "n_distinct",
        F.try_divide(F.lit(100.0) * F.col("n_distinct"), n_rows - F.col("n_missing")).alias("distinct_pct"),
        "n_missing",
        (F.lit(100.0) * F.col("n_missing") / n_rows).alias("missing_pct"),
        F.col("min").alias("min_value"),
        F.col("max").alias("max_value"),
        F.col("mean").alias("mean_value"),
        "n_negative",
    )


def category_counts(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Count of every value (null included) of each category column."""
    return value_counts(df, cols, "string")


def interaction(df: DataFrame, x: str = "time", y: str = "hourly_counts", bins: int = 10, value_type: str = "bigint") -> DataFrame:
    """Joint equal-width histogram of two numeric columns over rows where both are set."""
    pairs = (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast(value_type).alias("x"), F.col(y).cast(value_type).alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = pairs.select(
        F.struct(
            F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi")
        )
    ).scalar()
    xb = _exact_bin(F.col("x"), stats.getField("xlo"), stats.getField("xhi"), bins, value_type)
    yb = _exact_bin(F.col("y"), stats.getField("ylo"), stats.getField("yhi"), bins, value_type)
    return pairs.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(F.sum("n").cast("long").alias("count"))


def co_moments(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per column pair, over rows where both are set: their number, both means, and the sums of squared and joint deviations."""
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
            n = F.count_if(both)
            moments = [F.avg(x).alias("mean_a"), F.avg(y).alias("mean_b"), (F.var_pop(x) * n).alias("square_a"), (F.var_pop(y) * n).alias("square_b")]
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.alias("n_pairs"), *moments, (F.covar_pop(x, y) * n).alias("joint")))
    return df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def merge_co_moments(parts: DataFrame) -> DataFrame:
    """Co-moments of a whole table from those of its parts."""
    pair = ["column_a", "column_b"]
    n = F.col("n_pairs")
    whole = parts.groupBy(*pair).agg(*[F.try_divide(F.sum(n * F.col(m)), F.sum(n)).alias(f"whole_{m}") for m in ("mean_a", "mean_b")])
    away_a, away_b = (F.col(m) - F.col(f"whole_{m}") for m in ("mean_a", "mean_b"))
    sums = [F.sum(F.col(s) + n * x).alias(s) for s, x in (("square_a", away_a * away_a), ("square_b", away_b * away_b), ("joint", away_a * away_b))]
    means = [F.first(f"whole_{m}").alias(m) for m in ("mean_a", "mean_b")]
    return parts.join(whole, pair).groupBy(*pair).agg(F.sum(n).alias("n_pairs"), *means, *sums)


def correlation(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation for every column pair over rows where both are set.

    One pass computes all pairs.  The coefficient is null for fewer than
    two rows or when either column is constant over them.
    """
    return correlation_of(co_moments(df, cols))


def correlation_of(moments: DataFrame) -> DataFrame:
    """Correlations from co-moments."""
    spread = F.sqrt("square_a") * F.sqrt("square_b")
    return moments.select("column_a", "column_b", "n_pairs", F.when(F.col("n_pairs") >= 2, F.try_divide("joint", spread)).alias("correlation"))


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing and present value count for every column, in one pass."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).alias("n_missing"),
                (F.col("__rows") - F.col(c)).alias("n_present"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Every null pattern (list of null columns in table order) with its row count."""
    cols = df.columns
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    pattern = F.filter(flags, lambda x: x.isNotNull())
    return df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("count"))


def missing_distance(df: DataFrame) -> DataFrame:
    """Pairwise null-pattern distance: sqrt of rows where exactly one column is null.

    Works on the null patterns, so the pairwise step sees one row per
    pattern rather than one per table row.
    """
    cols = df.columns
    pats = missing_patterns(df)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            one = F.array_contains("missing_columns", a) != F.array_contains("missing_columns", b)
            tag = f"d{i}_{len(pairs)}"
            aggs.append(F.coalesce(F.sum(F.when(one, F.col("count"))), F.lit(0)).alias(tag))
            pairs.append((a, b, tag))
    wide = pats.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.sqrt(F.col(t).cast("double")).alias("distance"))
            for a, b, t in pairs
        ]
    )
    return wide.select(F.inline(rows))
