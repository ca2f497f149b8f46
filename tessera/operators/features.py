"""Feature preparation: calendar columns, feature vectors, splits, scaling, shrinkage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import literal_vector
from tessera.functions.vectors import soft_threshold as soft_threshold_expr
from tessera.operators.joins import sized_side

# The fifteen calendar columns of a daily price table, in their usual order.
CALENDAR_COLUMNS = (
    "Date", "Date_col", "Day", "DayofWeek", "DayofYear", "Week", "Is_month_end", "Is_month_start",
    "Is_quarter_end", "Is_quarter_start", "Is_year_end", "Is_year_start", "Is_leap_year", "Year", "Month",
)


def drop_calendar_columns(df: DataFrame, columns: tuple[str, ...] = CALENDAR_COLUMNS) -> DataFrame:
    """Remove the calendar columns, keeping the others in order; all must be present."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing calendar columns: {missing}")
    return df.drop(*columns)


def features_and_label(
    df: DataFrame, keep: tuple[str, ...] = (), drop: tuple[str, ...] = (), label: str | None = None
) -> DataFrame:
    """``(*keep, features array<double>, label)``.

    The value columns are those not kept aside and not dropped; the last of
    them (or ``label``) is the label and the rest, in order, are the features.
    A null value gives a null element.
    """
    values = [c for c in df.columns if c not in keep and c not in drop]
    label = label or values[-1]
    feats = [c for c in values if c != label]
    return df.select(
        *keep,
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def train_test_split(
    df: DataFrame, key: str | list[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('test' or 'train') from a seeded hash of the key.

    The decision depends only on the key values and the seed: it is the same
    in every run and under any partitioning, and equal keys agree.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]), F.lit(1_000_000))
    cut = int(round(test_size * 1_000_000))
    return df.withColumn("split", F.when(bucket < cut, F.lit("test")).otherwise(F.lit("train")))


def position_moments(
    df: DataFrame, features: str = "features", by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Per group: ``mean`` and ``sd`` arrays (population deviation, 1 where it is 0).

    Rows with null features are skipped. The explode feeds a partial
    aggregate, so only one partial row per task, group and position is shuffled.
    """
    by = list(by)
    exploded = df.filter(F.col(features).isNotNull()).select(*by, F.posexplode(features).alias("pos", "v"))
    per = exploded.groupBy(*by, "pos").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    per = per.withColumn("s", F.when((F.col("s") == 0) | F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s")))
    packed = per.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("pos", "m", "s"))).alias("kv"))
    return packed.select(
        *by,
        F.transform("kv", lambda e: e["m"]).alias("mean"),
        F.transform("kv", lambda e: e["s"]).alias("sd"),
    )


def standardize(
    train: DataFrame, df: DataFrame, features: str = "features", out: str = "scaled",
    by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Centre and scale ``df``'s vectors with the means and deviations of ``train``.

    A position with zero deviation is divided by 1. With no grouping the two
    statistics vectors (D values each) are inlined as literals; grouped
    statistics join on the group keys, broadcast only when their count is small.
    """
    by = list(by)
    moments = position_moments(train, features, by)
    if not by:
        row = moments.first()
        if row is None:
            return df.withColumn(out, F.lit(None).cast("array<double>"))
        mean, sd = literal_vector(row["mean"]), literal_vector(row["sd"])
        scaled = F.zip_with(F.zip_with(F.col(features), mean, lambda a, m: a - m), sd, lambda a, s: a / s)
        return df.withColumn(out, scaled)
    side, _ = sized_side(moments)
    joined = df.join(side, on=by, how="left")
    scaled = F.zip_with(
        F.zip_with(F.col(features), F.col("mean"), lambda a, m: a - m), F.col("sd"), lambda a, s: a / s
    )
    return joined.withColumn(out, scaled).drop("mean", "sd")


def soft_threshold(df: DataFrame, col: str = "features", kappa: float = 1.0, out: str = "shrunk") -> DataFrame:
    """Add ``out``: elementwise soft thresholding of an array column by ``kappa``."""
    return df.withColumn(out, soft_threshold_expr(col, kappa))
