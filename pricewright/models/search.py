"""Boosting hyperparameter search: random trials, then guided ones, each a distributed fit.

Each trial is persisted as soon as it completes, so an interrupted search can be resumed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import mape
from pricewright.models.booster import Booster
from pricewright.models.boosting import BoostingParams, fit_squared_log, gbt_fit
from pricewright.models.packing import get_fit_parallelism, is_packed
from pricewright.models.surrogate import Surrogate
from pricewright.operators.splits import DEFAULT_SEED
from pricewright.session import run_together
from pricewright.sources.folders import Folder
from pricewright.sources.tables import create_small_table
from pricewright.spec import FEATURES, LABEL

# Default search space: the lower and upper bound of each hyperparameter.
DEFAULT_BOUNDS = {
    "subsample": (0.0, 1.0),
    "max_depth": (5, 15),
    "learning_rate": (0.01, 0.5),
    "n_estimators": (100, 500),
    "base_score": (0.1, 0.8),
    "min_child_weight": (0.2, 0.8),
}
_INTEGER_PARAMS = ("max_depth", "n_estimators")
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class SearchOptions:
    """Search space and trial budget. Parameters without ``bounds`` are taken from ``fixed``.

    By default trials use the squared-log loss, subsample features and truncate integer
    parameters. With ``like_final_fit`` they are fitted exactly like the final model.
    """

    random_trials: int = 20
    guided_trials: int = 10
    bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=DEFAULT_BOUNDS.copy
    )
    seed: int = DEFAULT_SEED
    like_final_fit: bool = False
    fixed: BoostingParams = BoostingParams()

    def __post_init__(self) -> None:
        if self.random_trials < 2 or self.guided_trials < 1:
            raise ValueError(
                "a search needs at least 2 random trials and 1 guided trial"
            )
        for name, (low, high) in self.bounds.items():
            if name not in DEFAULT_BOUNDS or low > high:
                raise ValueError(f"cannot search {name} from {low} to {high}")

    def with_trees(self, min_trees: int, max_trees: int) -> SearchOptions:
        """Return a copy with new bounds on the number of trees."""
        return replace(
            self, bounds={**self.bounds, "n_estimators": (min_trees, max_trees)}
        )

    def params_at(
        self, point: Mapping[str, float], whole: Callable[[float], int] = round
    ) -> BoostingParams:
        """Return the parameters for a point. By default depth and tree count round half to even."""
        values = {
            name: whole(value) if name in _INTEGER_PARAMS else value
            for name, value in point.items()
        }
        return replace(self.fixed, seed=self.seed, **values)


@dataclass(frozen=True)
class Trial:
    """A completed trial. ``run_no`` counts the search runs that completed at least one trial."""

    trial_no: int
    run_no: int
    phase: str
    point: dict[str, float]
    score: float

    def values(self, names: Iterable[str]) -> list[float]:
        return [self.point[name] for name in names]


def evaluate_trial(
    train_df: DataFrame,
    validation_df: DataFrame,
    point: Mapping[str, float],
    options: SearchOptions = SearchOptions(),
) -> tuple[Booster, float]:
    """Fit ``point`` on ``train_df`` and return the model and its score, 1 - validation MAPE."""
    if options.like_final_fit:
        booster = gbt_fit(train_df, options.params_at(point))
    else:
        booster = fit_squared_log(train_df, options.params_at(point, whole=math.trunc))
    error = booster.predict(validation_df).agg(mape()).first()[0]
    if error is None:
        raise ValueError("there are no rows to validate on")
    return booster, 1 - error


def bayes_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    trials_dir: str,
    options: SearchOptions = SearchOptions(),
    stop_after: int | None = None,
) -> list[Trial]:
    """Run the trials missing from ``trials_dir``, up to trial ``stop_after``, and return all.

    A trial's random state depends only on the seed and trial number, so a resumed search evaluates
    the same points as an uninterrupted one. Random trials run concurrently; guided trials run
    sequentially because each depends on all previous trials. Resuming with different rows or
    features raises an error, since the scores would not be comparable.
    """
    if train_df.isEmpty() or validation_df.isEmpty():
        raise ValueError("a search needs rows to fit on and rows to validate on")
    spark = train_df.sparkSession
    folder = Folder(spark, trials_dir)
    _register_search_dir(
        folder, options, [_fingerprint(train_df), _fingerprint(validation_df)]
    )
    completed_trials = load_trials(spark, trials_dir)
    run_no = 1 + max((trial.run_no for trial in completed_trials), default=0)

    def run_trial(trial_no: int, previous_trials: Sequence[Trial] = ()) -> None:
        point = _suggest_next_point(trial_no, previous_trials, options)
        _, score = evaluate_trial(train_df, validation_df, point, options)
        trial = Trial(
            trial_no, run_no, "guided" if previous_trials else "random", point, score
        )
        folder.write_json(f"trial-{trial_no:06d}.json", asdict(trial))

    planned = range(1, options.random_trials + options.guided_trials + 1)[:stop_after]
    pending = sorted(set(planned) - {trial.trial_no for trial in completed_trials})
    random_jobs = [
        partial(run_trial, trial_no)
        for trial_no in pending
        if trial_no <= options.random_trials
    ]
    run_together(spark, random_jobs, get_fit_parallelism(train_df))
    for trial_no in pending:
        if trial_no > options.random_trials:
            run_trial(trial_no, load_trials(spark, trials_dir))
    return load_trials(spark, trials_dir)


def _suggest_next_point(
    trial_no: int, previous_trials: Sequence[Trial], options: SearchOptions
) -> dict[str, float]:
    """Return the surrogate model's suggestion, or a uniform sample if there are no trials yet."""
    rng = np.random.default_rng([options.seed, trial_no])
    values, highs = np.array(list(options.bounds.values()), dtype=float).T
    is_tunable = highs > values
    lows = values[is_tunable]
    spans = (highs - values)[is_tunable]
    if previous_trials:
        points = np.array([trial.values(options.bounds) for trial in previous_trials])
        scores = np.array([trial.score for trial in previous_trials])
        normalized_point = Surrogate(
            (points[:, is_tunable] - lows) / spans, scores
        ).most_promising(rng)
    else:
        normalized_point = rng.random(len(lows))
    values[is_tunable] = np.minimum(lows + normalized_point * spans, highs[is_tunable])
    return dict(zip(options.bounds, values.tolist(), strict=True))


def load_trials(spark: SparkSession, trials_dir: str) -> list[Trial]:
    """Load the completed trials of a search, in trial order."""
    folder = Folder(spark, trials_dir)
    return [
        Trial(**folder.read_json(name))
        for name in folder.names()
        if name.startswith("trial-")
    ]


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest score, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.score, -trial.trial_no))


def build_trials_table(
    spark: SparkSession, trials: Sequence[Trial], options: SearchOptions
) -> DataFrame:
    """Return one row per trial. The best trial's row includes the final depth and tree count."""
    best_trial = get_best_trial(trials)
    best_params = options.params_at(best_trial.point)
    min_trees, max_trees = options.bounds.get(
        "n_estimators", [options.fixed.n_estimators] * 2
    )
    params_ddl = "".join(f"{name} double, " for name in options.bounds)
    trials_df = create_small_table(
        spark,
        (
            (
                trial.trial_no,
                trial.run_no,
                trial.phase,
                *trial.values(options.bounds),
                trial.score,
            )
            for trial in trials
        ),
        f"trial_no int, run_no int, phase string, {params_ddl}score double",
    )
    is_best = F.col("trial_no") == best_trial.trial_no
    return trials_df.withColumns(
        {
            "is_best": is_best,
            "best_max_depth": F.when(is_best, best_params.max_depth),
            "best_n_estimators": F.when(is_best, best_params.n_estimators),
            "trees_min": F.lit(min_trees),
            "trees_max": F.lit(max_trees),
        }
    )


def _fingerprint(df: DataFrame) -> dict:
    """Fingerprint a dataset by its row count, a label checksum and two moments of each feature.

    Refitted text components are reproducible only up to floating-point error, so features are
    hashed only when they are packed into bins.
    """
    if is_packed(df):
        hashes = (F.xxhash64(LABEL), F.xxhash64(FEATURES, LABEL))
        checksums = (F.sum(hash_col.cast("decimal(38)")) for hash_col in hashes)
        n_rows, label_checksum, feature_checksum = df.agg(
            F.count("*"), *checksums
        ).first()
        return {
            "rows": [n_rows, int(label_checksum)],
            "features": [*(int(feature_checksum) % 2**64).to_bytes(8)],
        }
    n_rows, label_checksum, means, l2_norms = df.agg(
        F.count("*"),
        F.sum(F.xxhash64(LABEL).cast("decimal(38)")),
        Summarizer.mean(F.col(FEATURES), 1 + F.abs(LABEL)),
        Summarizer.normL2(F.col(FEATURES)),
    ).first()
    return {
        "rows": [n_rows, int(label_checksum)],
        "features": [*means, *(l2_norms / math.sqrt(n_rows))],
    }


def _register_search_dir(
    folder: Folder, options: SearchOptions, fingerprints: Sequence[dict]
) -> None:
    """Save the search settings, or validate them on resume. Only ``guided_trials`` may change."""
    settings = json.loads(json.dumps(asdict(options))) | {
        "rows": [fp["rows"] for fp in fingerprints]
    }
    del settings["guided_trials"]
    features = np.array([fp["features"] for fp in fingerprints])
    if not (folder / _SETTINGS_FILE).exists():
        folder.write_json(_SETTINGS_FILE, settings | {"features": features.tolist()})
    stored_settings = folder.read_json(_SETTINGS_FILE)
    changed_keys = [
        name for name, value in settings.items() if stored_settings.get(name) != value
    ]
    stored_features = np.array(stored_settings.get("features", []))
    if stored_features.shape != features.shape or not np.allclose(
        stored_features, features, rtol=1e-7, atol=1e-6
    ):
        changed_keys.append("features")
    if changed_keys:
        raise ValueError(
            f"cannot resume the search in {folder.path} with other {', '.join(changed_keys)}"
        )
