"""CLI for the training and scoring jobs, run with ``python -m pricewright`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from pricewright.functions import CycleMode, DateOptions
from pricewright.models.boosting import BoostingParams
from pricewright.models.price_model import DEFAULT_VERSION
from pricewright.models.search import SearchOptions
from pricewright.plans.csv_inputs import CsvInputs
from pricewright.plans.score import run_scoring
from pricewright.plans.train import TrainingOptions, run_training
from pricewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    inputs = CsvInputs(args.drugs, args.packaging, args.ingredients)
    print(args.job(build_session(), inputs, args))


def _train_command(
    spark: SparkSession, inputs: CsvInputs, chosen: argparse.Namespace
) -> str:
    search = SearchOptions(
        chosen.random_trials,
        chosen.guided_trials,
        seed=chosen.seed,
        like_final_fit=chosen.tune_like_final_fit,
        fixed=BoostingParams(
            max_bins=chosen.max_bins, min_leaf_share=chosen.min_leaf_share
        ),
    )
    options = TrainingOptions(
        search=search.with_trees(*chosen.trees),
        folds=chosen.folds,
        repeats=chosen.repeats,
        hide_holdout=chosen.hide_holdout,
        dates=DateOptions(chosen.as_of, chosen.cycle, chosen.date_pattern),
    )
    result = run_training(
        spark, inputs, chosen.models, chosen.version, options, chosen.trials_dir
    )
    return json.dumps(result.model.summary, indent=2)


def _score_command(
    spark: SparkSession, inputs: CsvInputs, chosen: argparse.Namespace
) -> str:
    return run_scoring(
        spark, inputs, chosen.models, chosen.output, chosen.version, chosen.as_of
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    for table in ("drugs", "packaging", "ingredients"):
        add(f"--{table}", required=True, help="a headed CSV file, or a folder of them")
    add("--models", required=True, help="the folder of saved models")
    add("--version", default=DEFAULT_VERSION, help="the model's name in that folder")

    parser = argparse.ArgumentParser(prog="pricewright")
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", parents=[common_parser], help="tune, evaluate and save a model"
    )
    train.set_defaults(job=_train_command)
    add = train.add_argument
    defaults = TrainingOptions()
    add("--random-trials", type=int, default=defaults.search.random_trials)
    add("--guided-trials", type=int, default=defaults.search.guided_trials)
    add(
        "--trees",
        type=int,
        nargs=2,
        default=defaults.search.bounds["n_estimators"],
        help="bounds",
    )
    add(
        "--max-bins",
        type=int,
        default=defaults.search.fixed.max_bins,
        help="fewer are faster",
    )
    add(
        "--min-leaf-share",
        type=float,
        default=0.0,
        help="bounds the leaves of deep trees",
    )
    add("--folds", type=int, default=defaults.folds)
    add("--repeats", type=int, default=defaults.repeats)
    add("--seed", type=int, default=defaults.search.seed)
    add(
        "--as-of",
        type=date.fromisoformat,
        default=defaults.dates.as_of,
        help="YYYY-MM-DD",
    )
    add(
        "--cycle", type=CycleMode, choices=list(CycleMode), default=defaults.dates.cycle
    )
    add("--date-pattern", help="a Spark datetime pattern, if dates are not in ISO form")
    add(
        "--hide-holdout",
        action="store_true",
        help="fit feature state without the holdout",
    )
    add(
        "--tune-like-final-fit",
        action="store_true",
        help="tune with the kept model's loss",
    )
    add(
        "--trials-dir",
        help="keep finished trials here, so that a rerun resumes the search",
    )

    score = subparsers.add_parser(
        "score", parents=[common_parser], help="price drugs with a saved model"
    )
    score.set_defaults(job=_score_command)
    score.add_argument(
        "--output", required=True, help="the folder that receives the submission"
    )
    score.add_argument(
        "--as-of", type=date.fromisoformat, help="overrides the model's own date"
    )
    return parser


if __name__ == "__main__":
    main()
