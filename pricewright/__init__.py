"""Feature engineering and price regression for large product tables, on Spark."""

from pricewright.drugs import DRUG_SPEC
from pricewright.features.components import TextOptions
from pricewright.features.featurizer import Featurizer
from pricewright.functions import CycleMode, DateOptions
from pricewright.models.boosting import BoostingParams
from pricewright.models.search import SearchOptions
from pricewright.plans.csv_inputs import CsvInputs
from pricewright.plans.score import run_scoring
from pricewright.plans.train import (
    TrainingOptions,
    labelled_rows,
    run_training,
    train_model,
)
from pricewright.session import build_session
from pricewright.spec import FeatureSpec

__all__ = [
    "DRUG_SPEC",
    "BoostingParams",
    "CsvInputs",
    "CycleMode",
    "DateOptions",
    "FeatureSpec",
    "Featurizer",
    "SearchOptions",
    "TextOptions",
    "TrainingOptions",
    "build_session",
    "labelled_rows",
    "run_scoring",
    "run_training",
    "train_model",
]
