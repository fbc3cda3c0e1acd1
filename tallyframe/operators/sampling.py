"""Estimates from a uniform row sample, for a quick look at very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.tables import ROW_FILE, ROW_INDEX

_UNIT = 2**53


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    When ``df`` carries the row identity columns of ``read_table(...,
    row_identity=True)``, a row is kept when a hash of its file, position and
    the seed, read as a number in [0, 1), is below ``fraction``. The draw then
    depends on nothing but the row and the seed: the same seed gives the same
    sample on any cluster and any split of the files, repeated rows are drawn
    separately, and the sample commutes with filters, which still reach the
    scan. Other DataFrames use Spark's per-partition sampler. Either way the
    sample is drawn inside the scan tasks, with no shuffle.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if ROW_FILE in df.columns and ROW_INDEX in df.columns:
        draw = F.pmod(F.xxhash64(F.col(ROW_FILE), F.col(ROW_INDEX), F.lit(seed)), F.lit(_UNIT)) / F.lit(
            float(_UNIT)
        )
        return df.where(draw < F.lit(fraction)).drop(ROW_FILE, ROW_INDEX)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
