"""Prepare model input rows from the raw drug, packaging and ingredient tables.

Training and scoring share every step but one: drugs with no matching packaging are dropped for
training and kept for scoring. Drugs with no ingredient row are dropped from both. Duplicate
drugs, conflicting packaging rows and multiple ingredients all cause join fan-out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright import drugs as schema
from pricewright.drugs import (
    DESCRIPTION,
    DRUG_ID,
    DRUG_SPEC,
    PACKAGING_FEATURES,
    PACKAGING_JOIN_KEY,
    PRICE,
)
from pricewright.functions import (
    DateOptions,
    is_usable_price,
    log_target,
    marketing_cycle,
    nan_to_null,
    normalize_text,
    parse_date,
    parse_percent,
    weeks_from,
)
from pricewright.operators.dedup import dedup_large, dedup_subset
from pricewright.operators.joins import (
    fits_broadcast,
    inner_join_on_key,
    join_text_inner,
    join_text_left,
    write_bucketed_table,
    with_text_key,
)
from pricewright.operators.skew import is_file_scan, estimate_size_bytes
from pricewright.operators.statistics import cast_to_doubles
from pricewright.session import run_together
from pricewright.sources.keyed_table import KeyedTable, can_broadcast_keys
from pricewright.spec import LABEL, require_columns
from pricewright.workspace import ScratchSpace, materialize, eager_shuffle_cleanup

HAS_PACKAGING = "has_packaging"
# Drugs are joined in slices of roughly this many bytes on disk. Each slice rescans the packaging
# table, so the slice count is capped to keep the total work linear in the input size.
_SLICE_BYTES, _MAX_SLICES = 2**25, 4


@dataclass(frozen=True)
class LookupTables:
    """Lookup tables joined to drugs: deduplicated packaging (``packs``) and ``ingredients``."""

    packs: DataFrame
    ingredients: DataFrame
    keyed: tuple[KeyedTable, KeyedTable] | None = None

    @classmethod
    def from_raw(cls, packaging: DataFrame, ingredients: DataFrame) -> LookupTables:
        """Build the lookups from the raw tables.

        Packaging too large to broadcast is materialized, since every join then scans it twice.
        """
        require_columns(ingredients, schema.INGREDIENT_COLUMNS, "ingredients")
        packs = get_joinable_packs(packaging)
        if not fits_broadcast(packs):
            packs = materialize(packs, "packs", release_shuffles=True)
        return cls(packs, ingredients.select(*schema.INGREDIENT_COLUMNS))

    def materialized(self) -> LookupTables:
        """Materialize both tables once, for jobs that join many batches against them."""
        packs = _bucket_if_large(self.packs, PACKAGING_JOIN_KEY)
        ingredients = _bucket_if_large(self.ingredients, DRUG_ID)
        if fits_broadcast(packs) and fits_broadcast(ingredients):
            return LookupTables(packs, ingredients)
        keyed_tables = KeyedTable.of(packs, PACKAGING_JOIN_KEY), KeyedTable.of(
            ingredients, DRUG_ID
        )
        return LookupTables(packs, ingredients, keyed_tables)

    @contextmanager
    def for_batch(self, drugs: DataFrame) -> Iterator[LookupTables]:
        """Yield the lookups, with large materialized tables filtered to the keys in ``drugs``.

        The result is valid only inside the ``with`` block. A large batch gets the full tables
        and joins against them in place.
        """
        if self.keyed is None or not can_broadcast_keys(drugs):
            yield self
            return
        with ScratchSpace(drugs.sparkSession, "batch-lookups") as scratch:
            join_keys = scratch.table(
                drugs.select(
                    DRUG_ID, normalize_text(DESCRIPTION).alias(PACKAGING_JOIN_KEY)
                )
            )

            def filter_lookup(table: KeyedTable, full_df: DataFrame) -> DataFrame:
                filtered_df = table.narrowed_to(join_keys)
                return full_df if filtered_df is None else scratch.table(filtered_df)

            yield LookupTables(
                *map(filter_lookup, self.keyed, (self.packs, self.ingredients))
            )


def dedup_packaging(packaging: DataFrame) -> DataFrame:
    """Deduplicate on normalized description and packaging features, adding an ``n_copies`` count."""
    require_columns(packaging, schema.PACKAGING_COLUMNS, "packaging")
    return _dedup_packs(
        packaging.withColumn(PACKAGING_JOIN_KEY, normalize_text(DESCRIPTION))
    )


def get_joinable_packs(packaging: DataFrame) -> DataFrame:
    """Return the distinct packaging rows that have a description, as only these can match a drug."""
    require_columns(packaging, schema.PACKAGING_COLUMNS, "packaging")
    return _dedup_packs(with_text_key(packaging, DESCRIPTION, PACKAGING_JOIN_KEY)).drop(
        "n_copies"
    )


def add_cycle_columns(drugs: DataFrame, dates: DateOptions) -> DataFrame:
    """Add the parsed ``declared_on`` and ``authorized_on`` dates and the three cycles in weeks."""
    return drugs.withColumns(
        {
            "declared_on": parse_date(schema.DECLARATION_DATE, dates.pattern),
            "authorized_on": parse_date(schema.AUTHORIZATION_DATE, dates.pattern),
        }
    ).withColumns(
        {
            "marketing_declaration_cycle": weeks_from("declared_on", dates.as_of),
            "marketing_authorization_cycle": weeks_from("authorized_on", dates.as_of),
            "marketing_cycle": marketing_cycle(
                "declared_on", "authorized_on", dates.cycle
            ),
        }
    )


def training_rows(
    drugs: DataFrame, lookups: LookupTables, dates: DateOptions = DateOptions()
) -> DataFrame:
    """Inner join drugs with a valid price to packaging and ingredients, labeled with log price."""
    require_columns(drugs, schema.LABELED_DRUG_COLUMNS, "drugs")
    valid_df = drugs.select(*schema.LABELED_DRUG_COLUMNS).filter(is_usable_price(PRICE))
    with_packaging_df = join_text_inner(
        _derive_drug_columns(valid_df, dates),
        lookups.packs,
        DESCRIPTION,
        PACKAGING_JOIN_KEY,
    )
    joined_df = inner_join_on_key(
        with_packaging_df, lookups.ingredients, DRUG_ID, left_like=drugs
    )
    return joined_df.select(
        DRUG_ID,
        PACKAGING_JOIN_KEY,
        *DRUG_SPEC.inputs,
        PRICE,
        log_target(PRICE).alias(LABEL),
    )


def scoring_rows(
    drugs: DataFrame,
    lookups: LookupTables,
    dates: DateOptions = DateOptions(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left join drugs to packaging and inner join them to ingredients.

    Packaging features are null for unmatched drugs. The ``keep`` columns are passed through.
    """
    require_columns(drugs, schema.UNLABELED_DRUG_COLUMNS, "drugs")
    unlabeled_df = drugs.select(*schema.UNLABELED_DRUG_COLUMNS, *keep)
    packs = lookups.packs.withColumn(HAS_PACKAGING, F.lit(True))
    with_packaging_df = join_text_left(
        _derive_drug_columns(unlabeled_df, dates),
        packs,
        DESCRIPTION,
        PACKAGING_JOIN_KEY,
    )
    joined_df = inner_join_on_key(
        with_packaging_df, lookups.ingredients, DRUG_ID, left_like=drugs
    )
    has_packaging = F.isnotnull(HAS_PACKAGING).alias(HAS_PACKAGING)
    return joined_df.select(
        DRUG_ID, PACKAGING_JOIN_KEY, has_packaging, *DRUG_SPEC.inputs, *keep
    )


def prepare_in_slices(
    prepare_fn: Callable[[DataFrame, LookupTables], DataFrame],
    drugs: DataFrame,
    lookups: LookupTables,
) -> list[DataFrame]:
    """Return ``prepare_fn(drugs, lookups)`` as slices hash-partitioned by drug ID.

    Shuffle data is many times larger than the source Parquet files. Writing the slices
    sequentially needs shuffle space for only one at a time. A small table yields a single slice.
    """
    n_slices = min(_MAX_SLICES, math.ceil(estimate_size_bytes(drugs) / _SLICE_BYTES))
    if n_slices <= 1:
        return [prepare_fn(drugs, lookups)]
    require_columns(drugs, [DRUG_ID], "drugs")
    # Equal IDs hash differently if their data types differ.
    id_types_match = (
        drugs.schema[DRUG_ID].dataType == lookups.ingredients.schema[DRUG_ID].dataType
    )

    def prepare_slice(slice_index: int) -> DataFrame:
        in_slice = F.pmod(F.xxhash64(DRUG_ID), F.lit(n_slices)) == slice_index
        ingredients = (
            lookups.ingredients.filter(in_slice)
            if id_types_match
            else lookups.ingredients
        )
        return prepare_fn(
            drugs.filter(in_slice), LookupTables(lookups.packs, ingredients)
        )

    with eager_shuffle_cleanup(drugs.sparkSession):
        return run_together(
            drugs.sparkSession, [partial(prepare_slice, i) for i in range(n_slices)]
        )


def training_slices(
    drugs: DataFrame, lookups: LookupTables, dates: DateOptions = DateOptions()
) -> list[DataFrame]:
    """Return ``training_rows`` in slices, for jobs that materialize them."""
    return prepare_in_slices(partial(training_rows, dates=dates), drugs, lookups)


def invalid_price_reason() -> Column:
    """Return ``missing`` or ``out_of_range`` for an invalid price, and null for a valid one."""
    missing_case = F.when(nan_to_null(PRICE).isNull(), "missing")
    return missing_case.when(~is_usable_price(PRICE), "out_of_range")


def unusable_prices(drugs: DataFrame) -> DataFrame:
    """Return the rows excluded from training for an invalid price, with the reason in ``problem``."""
    return drugs.filter(~is_usable_price(PRICE)).withColumn(
        "problem", invalid_price_reason()
    )


def _bucket_if_large(lookup: DataFrame, key: str) -> DataFrame:
    if fits_broadcast(lookup) or not is_file_scan(lookup):
        lookup = materialize(lookup, "lookup")
    return lookup if fits_broadcast(lookup) else write_bucketed_table(lookup, key)


def _derive_drug_columns(drugs: DataFrame, dates: DateOptions) -> DataFrame:
    """Derive the drug-level columns before the joins fan out the rows."""
    return add_cycle_columns(drugs, dates).withColumns(
        {
            schema.REIMBURSEMENT_RATE: parse_percent(schema.REIMBURSEMENT_RATE),
            schema.COMPANY: normalize_text(schema.COMPANY),
        }
    )


def _dedup_packs(keyed_df: DataFrame) -> DataFrame:
    packs = cast_to_doubles(
        keyed_df.select(PACKAGING_JOIN_KEY, *PACKAGING_FEATURES), PACKAGING_FEATURES
    )
    if packs.isStreaming or fits_broadcast(packs):
        return dedup_subset(packs, packs.columns)
    return dedup_large(packs, PACKAGING_JOIN_KEY)
