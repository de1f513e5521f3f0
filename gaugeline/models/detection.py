"""Anomaly detection on readings using control limits, z-scores and an isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, zeroifnull

from gaugeline.models.forest import Forest, flag_suspects
from gaugeline.models.sampling import LOT, lot, pools, with_population
from gaugeline.operators.baselines import BaselineScorer, explode_windows
from gaugeline.operators.relational import cached
from gaugeline.settings import DEFAULT_FOREST, Chart, ForestSettings
from gaugeline.sources.folders import RowFilter

READING_WINDOW_KEY = ("reading_id", "win_start")


class Detectors:
    """Baselines for ``readings`` and an isolation forest fit on values and per-window z-scores.

    Only the baselines are materialised. The (reading, window) pairs that train the trees are
    sampled before the baseline join, so the full input is joined only once, for the threshold.
    """

    def __init__(
        self,
        readings: DataFrame,
        chart: Chart,
        forest_settings: ForestSettings = DEFAULT_FOREST,
    ) -> None:
        self._baselines = baselines = BaselineScorer.stored(readings, chart)
        feature_cols = (chart.value, "z_score")
        num_pairs = _count_pairs(baselines)
        features_df = baselines.with_z_scores(readings).withColumn(
            "z_score", explode("z_scores")
        )
        pairs_df = with_population(explode_windows(readings, chart), num_pairs)
        with cached(
            pools(
                pairs_df.withColumn(LOT, lot(forest_settings.seed, READING_WINDOW_KEY)),
                forest_settings,
            )
        ) as sample_df:
            scored_sample_df = baselines.needed_by(sample_df).score_pairs(sample_df)
            self._forest = Forest.fit(
                features_df,
                feature_cols,
                READING_WINDOW_KEY,
                forest_settings,
                num_pairs,
                scored_sample_df,
            )

    def flag(self, readings: DataFrame) -> DataFrame:
        """Return one row per (reading, window) pair, with its baseline and three anomaly flags.

        ``readings`` may be any subset of the readings the detectors were fit on.
        """
        pairs_df = explode_windows(readings, self._baselines.chart)
        return self._forest.flag(
            self._baselines.score_pairs(pairs_df), split_ties_by=READING_WINDOW_KEY
        )


def score_candidate_pairs(
    readings: DataFrame,
    chart: Chart,
    forest_settings: ForestSettings,
    row_filter: RowFilter,
) -> DataFrame:
    """Score all readings as ``Detectors`` would, omitting most pairs that no detector flags."""
    baselines = BaselineScorer.stored(readings, chart)
    pairs_df = baselines.score_in_windows(readings)
    num_pairs = _count_pairs(baselines)
    exceeds_limits = greatest("is_spc_anomaly", "is_z_score_outlier") == 1
    return flag_suspects(
        pairs_df,
        (chart.value, "z_score"),
        READING_WINDOW_KEY,
        forest_settings,
        num_pairs,
        exceeds_limits,
        row_filter,
    )


def _count_pairs(baselines: BaselineScorer) -> int:
    return baselines.windows.agg(zeroifnull(F.sum("sample_count"))).first()[0]
