"""Default training budgets for the predefined queries, which accept overrides as arguments.

Every fit uses all rows and features, but fewer trees, trials and bins than the library defaults,
so that a query finishes in a minute or two rather than hours.
"""

from dataclasses import replace

from pricewright.models.boosting import BoostingParams
from pricewright.models.search import SearchOptions
from pricewright.plans.train import TrainingOptions

QUICK_BASE_PARAMS = BoostingParams(max_bins=32)
QUICK_FIT_PARAMS = replace(
    QUICK_BASE_PARAMS,
    max_depth=4,
    learning_rate=0.5,
    n_estimators=10,
    # Prevent one or two mistyped prices from forming their own leaf.
    min_child_weight=3,
    shrink_first_tree=False,
)
# Use more trees than the default patience so that early stopping can trigger.
LONG_FIT_PARAMS = replace(
    QUICK_FIT_PARAMS, max_depth=2, learning_rate=1.0, n_estimators=300
)
QUICK_SEARCH_OPTIONS = SearchOptions(
    random_trials=4, guided_trials=1, fixed=QUICK_BASE_PARAMS
).with_trees(4, 6)
QUICK_TRAINING_OPTIONS = TrainingOptions(search=QUICK_SEARCH_OPTIONS)

# A sample point in the search space, for inspecting a single trial.
SAMPLE_TRIAL_PARAMS = {
    "subsample": 0.6,
    "max_depth": 5.0,
    "learning_rate": 0.5,
    "n_estimators": 8.0,
    "base_score": 0.8,
    "min_child_weight": 0.5,
}
