"""Fitted feature transformers: imputers, scalers and encoders.

Fitting is one aggregate over all columns and returns a small statistics
object held on the Spark driver (a few numbers per column, or a vocabulary table
that stays a DataFrame). Applying it is a projection, or a join for a
vocabulary, so a fitted transformer works on any later table, batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions import clean_text, number_or_null
from tablefit.operators.ordered import exact_quantiles
from tablefit.operators.profile import modes, numeric_long, text_long, value_frequencies

SMALL_SPREAD = 1e-8
MAX_CATEGORIES = 10_000


class TooManyCategoriesError(ValueError):
    """A column has more categories than an encoder allows."""


class EmptyColumnError(ValueError):
    """A fill value cannot be learned because a column has no present value."""


@dataclass(frozen=True)
class FillValues:
    """Per-column fill values learned by an imputer."""

    values: dict[str, object]

    def transform(self, df: DataFrame, text: bool = False) -> DataFrame:
        """Replace missing cells (NULL, NaN, or missing text tokens) by the fill values."""
        out = df
        for c, v in self.values.items():
            cur = clean_text(c) if text else number_or_null(c)
            out = out.withColumn(c, F.coalesce(cur, F.lit(v)))
        return out


def _require_all(values: dict[str, object]) -> dict[str, object]:
    empty = [c for c, v in values.items() if v is None]
    if empty:
        raise EmptyColumnError(f"no present value to learn a fill value for: {', '.join(empty)}")
    return values


def fit_mean(df: DataFrame, cols: Sequence[str]) -> FillValues:
    """Mean of present values per column, in one aggregate."""
    row = df.agg(*[F.avg(number_or_null(c)).alias(c) for c in cols]).first()
    return FillValues(_require_all({c: row[c] for c in cols}))


def fit_median(df: DataFrame, cols: Sequence[str]) -> FillValues:
    """Interpolated median of present values per column (exact, distributed)."""
    q = exact_quantiles(numeric_long(df, cols), ["column_name"], "value", [0.5])
    got = {r["column_name"]: r["q"] for r in q.select("column_name", "q").collect()}
    return FillValues(_require_all({c: got.get(c) for c in cols}))


def fit_mode(df: DataFrame, cols: Sequence[str], text: bool = True) -> FillValues:
    """Most frequent present value per column, ties to the smallest value."""
    long = text_long(df, cols) if text else numeric_long(df, cols)
    got = {r["column_name"]: r["value"] for r in modes(value_frequencies(long)).collect()}
    return FillValues(_require_all({c: got.get(c) for c in cols}))


def fill_constant(df: DataFrame, text_fills: dict[str, str], number_fills: dict[str, float]) -> DataFrame:
    """Replace missing cells with fixed values; present cells are returned unchanged."""
    out = df
    for c, v in text_fills.items():
        out = out.withColumn(c, F.when(clean_text(c).isNull(), F.lit(v)).otherwise(F.col(c)))
    for c, v in number_fills.items():
        out = out.withColumn(c, F.coalesce(number_or_null(c), F.lit(float(v))))
    return out


@dataclass(frozen=True)
class Scaling:
    """Per-column centre and scale; ``raw_scale`` keeps the unreplaced spread."""

    center: dict[str, float]
    scale: dict[str, float]
    raw_scale: dict[str, float] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """``(x - centre) / scale``; NULL and NaN stay NULL."""
        return df.withColumns({c: (number_or_null(c) - F.lit(self.center[c])) / F.lit(self.scale[c])
                               for c in self.center})

    def expressions(self) -> dict[str, Column]:
        """The scaling of each column as an expression."""
        return {c: (number_or_null(c) - F.lit(self.center[c])) / F.lit(self.scale[c]) for c in self.center}

    def inverse(self, df: DataFrame, use_raw: bool = False) -> DataFrame:
        """Map scaled values back: ``z * scale + centre``."""
        sc = self.raw_scale if use_raw else self.scale
        return df.withColumns({c: F.col(c) * F.lit(sc[c]) + F.lit(self.center[c]) for c in self.center})


def fit_standard(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> Scaling:
    """Mean and deviation (divisor ``count - ddof``) per column.

    A deviation below 1e-8, or undefined because there are too few values, is
    taken as 1 so the column is only centred.
    """
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        v = number_or_null(c)
        aggs += [F.avg(v).alias(f"m_{c}"), dev(v).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    center, scale = {}, {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        center[c] = 0.0 if m is None else float(m)
        scale[c] = 1.0 if (s is None or s != s or s < SMALL_SPREAD) else float(s)
    return Scaling(center, scale, dict(scale))


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> Scaling:
    """Minimum and range per column; a range below 1e-8 is taken as 1 (a constant maps to 0)."""
    aggs = []
    for c in cols:
        v = number_or_null(c)
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    center, scale, raw = {}, {}, {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        lo = 0.0 if lo is None else float(lo)
        rng = 0.0 if hi is None else float(hi) - lo
        center[c] = lo
        raw[c] = rng
        scale[c] = 1.0 if rng < SMALL_SPREAD else rng
    return Scaling(center, scale, raw)


class UnknownCategoryError(ValueError):
    """A value outside a fixed category order was found."""


def fit_vocabulary(df: DataFrame, col: str, max_categories: int = 100_000) -> DataFrame:
    """Distinct present cleaned values of ``col`` with codes 0..K-1 in code-point order.

    Returns a DataFrame ``(value, code)``; it is built from a partial aggregate
    of distinct values and numbered by a window over the vocabulary only, whose
    size is checked against ``max_categories`` first.
    """
    distinct = df.select(clean_text(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    size = distinct.count()
    if size > max_categories:
        raise TooManyCategoriesError(f"{col} has {size} categories, above {max_categories}")
    return distinct.select("value", (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("code"))


def encode_labels(df: DataFrame, col: str, vocabulary: DataFrame, code_col: str = "code",
                  unknown: str = "error") -> DataFrame:
    """Replace a text column by its cleaned value and add its vocabulary code.

    Missing cells get a NULL code. An unseen value raises under ``unknown="error"``
    and gets -1 under ``"ignore"``. The vocabulary joins as a hash join; Spark
    broadcasts it when its measured size is under the broadcast limit.
    """
    cleaned = df.withColumn(col, clean_text(col))
    joined = cleaned.join(vocabulary.withColumnRenamed("value", col).withColumnRenamed("code", code_col),
                          col, "left")
    missing_code = F.col(code_col).isNull() & F.col(col).isNotNull()
    if unknown == "error":
        fix = F.when(missing_code, F.raise_error(F.concat(F.lit("unseen category: "), F.col(col))).cast("int"))
    else:
        fix = F.when(missing_code, F.lit(-1))
    return joined.withColumn(code_col, F.coalesce(F.col(code_col), fix))


def ordinal_codes(df: DataFrame, col: str, order: Sequence[str], code_col: str = "code") -> DataFrame:
    """Code a cleaned text column by its position in ``order``; any other value fails the job."""
    cleaned = df.withColumn(col, clean_text(col))
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col)).cast("int") - 1
    bad = F.col(col).isNotNull() & (pos < 0)
    code = F.when(bad, F.raise_error(F.concat(F.lit("value outside the given order: "), F.col(col))).cast("int")
                  ).otherwise(F.when(F.col(col).isNotNull(), pos))
    return cleaned.withColumn(code_col, code)


def decode_labels(df: DataFrame, code_col: str, vocabulary: DataFrame, value_col: str) -> DataFrame:
    """Map codes back to labels with a left join; unknown codes and NULL give NULL."""
    vocab = vocabulary.select(F.col("code").alias(code_col), F.col("value").alias(value_col))
    return df.join(vocab, code_col, "left")


def category_table(df: DataFrame, cols: Sequence[str], max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """``(column_name, category)`` for every distinct present cleaned value, size-checked.

    One-hot encoding makes one output column per category, so an id or free-text
    column would explode the table; more than ``max_categories`` in any column
    is an error. The check is what makes the table safe to broadcast.
    """
    cats = (value_frequencies(text_long(df, cols))
            .select("column_name", F.col("value").alias("category")))
    widest = cats.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
    if widest > max_categories:
        raise TooManyCategoriesError(f"a column has {widest} categories, above {max_categories}")
    return cats


def one_hot_long(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str],
                 categories: DataFrame | None = None) -> DataFrame:
    """Long-form one-hot indicators for every category of every column, none dropped.

    Categories are the distinct present cleaned values (or a fitted
    ``category_table``); missing and unseen values give 0.0 everywhere. The
    size-checked category table is broadcast to the rows, so the output is
    produced without a shuffle of the rows.
    Output ``(*id_cols, feature, value)`` with ``feature = column_category``.
    """
    long = text_long(df, cols, id_cols)
    cats = category_table(df, cols) if categories is None else categories
    joined = long.join(F.broadcast(cats), "column_name")
    return joined.select(
        *id_cols,
        F.concat(F.col("column_name"), F.lit("_"), F.col("category")).alias("feature"),
        F.when(F.col("value").eqNullSafe(F.col("category")), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"))
