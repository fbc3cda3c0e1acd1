"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""

from tallyframe.operators.audit import number_findings, parse_failures
from tallyframe.operators.clustering import (
    ProfileClusters,
    fit_profile_clusters,
    label_agreement,
    point_counts,
)
from tallyframe.operators.dedup import distinct_rows, name_variants, repeated_keys
from tallyframe.operators.frequency import key_counts, top_counts, top_counts_per_group
from tallyframe.operators.profiles import (
    id_filter,
    mean_profile,
    success_counts,
    success_rates,
    with_rate,
)
from tallyframe.operators.sampling import bernoulli_sample
from tallyframe.operators.shares import share

__all__ = [
    "ProfileClusters",
    "bernoulli_sample",
    "distinct_rows",
    "fit_profile_clusters",
    "id_filter",
    "key_counts",
    "label_agreement",
    "mean_profile",
    "name_variants",
    "number_findings",
    "parse_failures",
    "point_counts",
    "repeated_keys",
    "share",
    "success_counts",
    "success_rates",
    "top_counts",
    "top_counts_per_group",
    "with_rate",
]
