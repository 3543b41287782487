"""Country-level convergence club clustering, following Phillips and Sul (2007).

Countries are ranked by their final level. A club starts at the first adjacent pair that converges,
and its *core* is the sequence of countries from there that maximizes the t statistic. Each
lower-ranked country is then tested together with the core. Qualifying countries are added in
descending order of t statistic, up to the largest club that passes the test. This repeats on the
remaining countries until no club forms. Adjacent clubs that converge jointly are merged.

Country-level tests run on the executors. The driver holds only aggregated path moments: one array
per club, and a few per slice (range partition) of a ranking.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from panelbook.models import log_t
from panelbook.scratch import stage
from panelbook.sources.tables import create_small_table

_COUNTRY_COLUMNS = ("country_code", "path")
_CLUBS_SCHEMA = (
    "search int, club_id int, club_size bigint, speed double, t_statistic double"
)


class _SliceSummary(NamedTuple):
    """A slice's total moments, the moments of its first and last country, and two serials.

    ``first_pair`` is the serial of the first country that converges with the next one in the slice.
    """

    total: np.ndarray
    first: np.ndarray
    last: np.ndarray
    first_pair: int | None
    last_serial: int


class _Club(NamedTuple):
    """A club's moments and the IDs of the search iterations whose results were merged into it."""

    moments: np.ndarray
    searches: list[int]


def _compute_path_moments(paths: pa.Array) -> np.ndarray:
    return log_t.compute_moments(paths.flatten().to_numpy().reshape(len(paths), -1))


def _sorted_serials_and_moments(countries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = countries.sort_by("serial")
    return sorted_table["serial"].to_numpy(), _compute_path_moments(
        sorted_table["path"].combine_chunks()
    )


def _converges(moments: np.ndarray) -> bool:
    return bool(
        moments[0, 0] > 1 and log_t.compute_t_statistic(moments) > log_t.CRITICAL_T
    )


def _summarize_slice(countries: pa.Table) -> pa.Table:
    serials, moments = _sorted_serials_and_moments(countries)
    pair_serials = serials[:-1][
        log_t.compute_t_statistic(moments[:-1] + moments[1:]) > log_t.CRITICAL_T
    ]
    return pa.table(
        {
            "slice": countries["slice"][:1],
            "moments": [np.ravel([moments.sum(axis=0), moments[0], moments[-1]])],
            "first_pair": pa.array([min(pair_serials, default=None)], pa.int64()),
            "last_serial": serials[-1:],
        }
    )


class _Ranking:
    """Sorted countries, range-partitioned into slices, with a monotonically increasing ``serial``."""

    def __init__(self, countries: DataFrame, *order: Column):
        sorted_df = countries.repartitionByRange(*order).sortWithinPartitions(*order)
        id_columns = {
            "slice": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
        self.countries = stage(
            sorted_df.select(*_COUNTRY_COLUMNS).withColumns(id_columns), "ranking"
        )

    def slices(self, start_serial: int = 0) -> dict[int, _SliceSummary]:
        """Return the slice summaries in order, excluding countries before ``start_serial``."""
        schema = (
            "slice int, moments array<double>, first_pair bigint, last_serial bigint"
        )
        summaries = sorted(
            self._sliced(start_serial).applyInArrow(_summarize_slice, schema).collect()
        )
        return {
            slice_id: _SliceSummary(*np.reshape(moments, (3, -1, 3)), *serials)
            for slice_id, moments, *serials in summaries
        }

    def prefixes(
        self,
        slices: dict[int, _SliceSummary],
        start_serial: int,
        base: np.ndarray | int,
    ) -> DataFrame:
        """Return the cumulative ``moments`` (added to ``base``) and their ``t`` for each ``serial``."""
        slice_offsets = {}
        for slice_id, summary in slices.items():
            slice_offsets[slice_id], base = base, base + summary.total

        def compute_prefix_stats(countries: pa.Table) -> pa.Table:
            serials, moments = _sorted_serials_and_moments(countries)
            prefix_sums = slice_offsets[countries["slice"][0].as_py()] + moments.cumsum(
                axis=0
            )
            flat_sums = list(prefix_sums.reshape(len(prefix_sums), -1))
            return pa.table(
                {
                    "serial": serials,
                    "t": log_t.compute_t_statistic(prefix_sums),
                    "moments": flat_sums,
                }
            )

        schema = "serial bigint, t double, moments array<double>"
        return self._sliced(start_serial).applyInArrow(compute_prefix_stats, schema)

    def _sliced(self, start_serial: int) -> GroupedData:
        return (
            self.countries.filter(F.col("serial") >= start_serial)
            .drop("country_code")
            .groupBy("slice")
        )


def _find_first_converging_pair(slices: list[_SliceSummary]) -> int | None:
    for summary, next_summary in zip(slices, [*slices[1:], None], strict=True):
        if summary.first_pair is not None:
            return summary.first_pair
        if next_summary and _converges(summary.last + next_summary.first):
            return summary.last_serial
    return None


def _find_best_prefix(prefixes_df: DataFrame, score: Column) -> Row | None:
    return prefixes_df.agg(F.max_by(F.struct("serial", "moments"), score)).first()[0]


def _find_core(ranking: _Ranking) -> tuple[int, int, np.ndarray] | None:
    """Return the next core's first serial, last serial and moments, or None if there is no core."""
    start_serial, slices = 0, ranking.slices()
    if not slices:
        return None
    if not _converges(sum(summary.total for summary in slices.values())):
        if (start_serial := _find_first_converging_pair(list(slices.values()))) is None:
            return None
        slices = ranking.slices(start_serial)
    if _converges(total_moments := sum(summary.total for summary in slices.values())):
        return start_serial, slices[max(slices)].last_serial, total_moments
    serial, t = F.col("serial"), F.col("t")
    prefixes_df = ranking.prefixes(slices, start_serial, 0).filter(
        serial > start_serial
    )
    prefixes_df = stage(prefixes_df, "prefixes")
    first_failure = prefixes_df.agg(
        F.min(F.when(t <= log_t.CRITICAL_T, serial))
    ).scalar()
    core = _find_best_prefix(
        prefixes_df.filter(first_failure.isNull() | (serial < first_failure)),
        F.struct(t, -serial),
    )
    return start_serial, core.serial, np.reshape(core.moments, (-1, 3))


def _final_level_order() -> list[Column]:
    return [F.element_at("path", -1).desc(), F.asc("country_code")]


def _expand_club(
    core_moments: np.ndarray, non_core_df: DataFrame
) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Return the expanded club's moments, the added countries and the remaining countries."""
    t_statistic_udf = F.arrow_udf(
        lambda paths: pa.array(
            log_t.compute_t_statistic(core_moments + _compute_path_moments(paths))
        ),
        "double",
    )
    scored_df = stage(non_core_df.withColumn("fit", t_statistic_udf("path")), "fits")
    candidates = _Ranking(
        scored_df.filter(F.col("fit") > 0), F.desc("fit"), *_final_level_order()
    )
    passing_df = candidates.prefixes(candidates.slices(), 0, core_moments).filter(
        F.col("t") > log_t.CRITICAL_T
    )
    last_serial, moments = _find_best_prefix(passing_df, F.col("serial")) or (
        -1,
        core_moments,
    )
    is_member = F.col("serial") <= last_serial
    rejected_dfs = [
        scored_df.filter(F.col("fit") <= 0),
        candidates.countries.filter(~is_member),
    ]
    remaining_df = reduce(
        DataFrame.union, [df.select(*_COUNTRY_COLUMNS) for df in rejected_dfs]
    )
    return (
        np.reshape(moments, (-1, 3)),
        candidates.countries.filter(is_member),
        remaining_df,
    )


def find_clubs(paths_df: DataFrame) -> DataFrame:
    """Find convergence clubs among countries with equal-length ``path`` arrays.

    Returns one row per member with its ``club_id`` (from 1, richest club first), ``club_size``, and
    the club's convergence ``speed`` (NaN for identical paths) and ``t_statistic``. Divergent
    countries are omitted.
    """
    clubs: list[_Club] = []
    member_dfs = [paths_df.select("country_code", F.lit(0).alias("search")).limit(0)]
    while core := _find_core(ranking := _Ranking(paths_df, *_final_level_order())):
        first_serial, last_serial, moments = core
        lower_ranked_df = ranking.countries.filter(
            F.col("serial") > last_serial
        ).select(*_COUNTRY_COLUMNS)
        moments, added_df, paths_df = _expand_club(moments, lower_ranked_df)
        core_df = ranking.countries.filter(
            F.col("serial").between(first_serial, last_serial)
        )
        club = _Club(moments, [len(member_dfs)])
        member_dfs.append(
            core_df.union(added_df).select("country_code", F.lit(len(member_dfs)))
        )
        while clubs and _converges(merged_moments := clubs[-1].moments + club.moments):
            club = _Club(merged_moments, clubs.pop().searches + club.searches)
        clubs.append(club)

    summaries = []
    for club_id, (moments, search_ids) in enumerate(clubs, start=1):
        slope, t_statistic = map(float, log_t.fit_regression(moments))
        club_size = int(moments[0, 0])
        summaries += [
            (search_id, club_id, club_size, slope / 2, t_statistic)
            for search_id in search_ids
        ]
    clubs_df = create_small_table(paths_df.sparkSession, summaries, _CLUBS_SCHEMA)
    return reduce(DataFrame.union, member_dfs).join(clubs_df, "search").drop("search")
