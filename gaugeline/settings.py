"""Settings and defaults for the plant's control charts, isolation forests and streaming jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from gaugeline.functions.times import to_micros

# A series is one metric of one device. Its readings are sorted by event time, then delivery order.
SERIES_KEYS = ("device_id", "metric_name")
SERIES_ORDER = ("event_time", "reading_id")

SIGMAS = 3.0
Z_THRESHOLD = 3.5
START_POLICIES = ("latest", "earliest")
LATENESS_CLOCKS = ("arrival", "event")
# A forest is fitted in a single task, so cap the total rows sampled across its trees.
MAX_SAMPLED_ROWS = 1_000_000


@dataclass(frozen=True)
class Chart:
    """Configuration for a sliding-window control chart.

    Baselines are grouped by ``keys``. Windows have length ``window``, start at multiples of
    ``slide`` since the Unix epoch and are end-exclusive. ``identity`` is the unique ID column.
    """

    keys: tuple[str, ...]
    value: str = "metric_value"
    time: str = "event_time"
    window: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)
    sigmas: float = SIGMAS
    z_threshold: float = Z_THRESHOLD
    identity: str = "reading_id"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a chart needs at least one key column")
        if not timedelta(0) < self.slide <= self.window:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain a single reading."""
        return math.ceil(self.window / self.slide)

    @property
    def pane(self) -> timedelta:
        """The pane length (GCD of window and slide); readings in a pane share the same windows."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.window), to_micros(self.slide))
        )


FLEET_CHART = Chart(keys=("metric_name",))
DEVICE_CHART = Chart(keys=SERIES_KEYS)
SENSOR_CHART = Chart(
    keys=("sensor_id", "metric_type"), value="reading", identity="record_id"
)


@dataclass(frozen=True)
class LatenessPolicy:
    """The allowed lateness of a stream and the clock used to measure it.

    With the ``arrival`` clock, a reading is late if it was received more than ``allowed`` after
    its event time. This depends only on the reading, so results are independent of micro-batch
    boundaries. With the ``event`` clock, it is late if it lags the maximum event time of earlier
    batches by more than ``allowed``, which is Spark's standard watermark.

    When ``partitions`` is set to the input's partition count, the arrival clock tracks the slowest
    partition, so none may stay idle for long. A job fails if an on-time reading falls behind that
    clock.
    """

    allowed: timedelta = timedelta(minutes=10)
    clock: str = "arrival"
    partitions: int = 1

    def __post_init__(self) -> None:
        if self.clock not in LATENESS_CLOCKS:
            raise ValueError(f"the lateness clock must be one of {LATENESS_CLOCKS}")
        if self.partitions < 1:
            raise ValueError("an input has at least one partition")


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings; ``contamination`` is the fraction of training rows flagged."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2:
            raise ValueError("a forest needs at least one tree and two rows per tree")
        if self.trees * self.sample_size > MAX_SAMPLED_ROWS:
            raise ValueError(
                f"a forest may sample at most {MAX_SAMPLED_ROWS} rows in all"
            )
        if not 0 <= self.contamination < 1:
            raise ValueError("contamination must be at least 0 and below 1")

    @property
    def max_depth(self) -> int:
        """The depth of a balanced tree over one sample; rows with longer paths are inliers."""
        return math.ceil(math.log2(self.sample_size))


DEFAULT_LATENESS = LatenessPolicy()
DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class DetectionSettings:
    """All settings that determine a streaming job's anomaly detection results."""

    chart: Chart
    lateness: LatenessPolicy = DEFAULT_LATENESS
    forest: ForestSettings = DEFAULT_FOREST


@dataclass(frozen=True)
class Run:
    """Checkpoint, start position and trigger settings for a streaming job.

    Each sink checkpoints to its own subdirectory of ``checkpoint``. ``start`` applies only to the
    first run; restarts resume from the checkpoint. With ``once``, the job stops after processing
    the records available at startup. Otherwise it triggers a micro-batch every ``interval``, or
    as soon as possible after that.
    """

    checkpoint: str
    start: str = "latest"
    once: bool = False
    interval: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.start not in START_POLICIES:
            raise ValueError(f"the start policy must be one of {START_POLICIES}")
