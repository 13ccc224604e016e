"""Schemas of the drug tables and the feature spec of the price model."""

from pricewright.spec import FeatureSpec

DRUG_ID = "drug_id"
PRICE = "price"
DESCRIPTION = "description"
PACKAGING_JOIN_KEY = "lower_description"
COMPANY = "pharmaceutical_companies"
INGREDIENT = "active_ingredient"
REIMBURSEMENT_RATE = "reimbursement_rate"
DECLARATION_DATE = "marketing_declaration_date"
AUTHORIZATION_DATE = "marketing_authorization_date"

# Packaging unit types. Each has a 0/1 flag column and a count column in the packaging table.
PACKAGING_UNITS = (
    "plaquette",
    "ampoule",
    "flacon",
    "tube",
    "stylo",
    "seringue",
    "pilulier",
    "sachet",
    "comprime",
    "gelule",
    "film",
    "poche",
    "capsule",
)
PACKAGING_FEATURES = (
    *(f"label_{unit}" for unit in PACKAGING_UNITS),
    *(f"count_{unit}" for unit in PACKAGING_UNITS),
    "count_ml",
)

# Durations in weeks, derived from the two date columns during preprocessing.
CYCLE_FEATURES = (
    "marketing_declaration_cycle",
    "marketing_authorization_cycle",
    "marketing_cycle",
)

# The categorical columns of the drug tables.
CATEGORICAL_FEATURES = (
    "marketing_authorization_status",
    "marketing_status",
    "approved_for_hospital_use",
    "marketing_authorization_process",
    "dosage_form",
    "route_of_administration",
)

# Required columns and data types of each input table.
UNLABELED_DRUG_COLUMNS = dict.fromkeys(
    (
        DRUG_ID,
        DESCRIPTION,
        COMPANY,
        REIMBURSEMENT_RATE,
        DECLARATION_DATE,
        AUTHORIZATION_DATE,
        *CATEGORICAL_FEATURES,
    ),
    "string",
)
LABELED_DRUG_COLUMNS = {**UNLABELED_DRUG_COLUMNS, PRICE: "double"}
PACKAGING_COLUMNS = {
    DESCRIPTION: "string",
    **dict.fromkeys(PACKAGING_FEATURES, "double"),
}
INGREDIENT_COLUMNS = {DRUG_ID: "string", INGREDIENT: "string"}

DRUG_SPEC = FeatureSpec(
    id_column=DRUG_ID,
    target=PRICE,
    numeric=(*CYCLE_FEATURES, *PACKAGING_FEATURES, REIMBURSEMENT_RATE),
    categories=CATEGORICAL_FEATURES,
    texts=(INGREDIENT, COMPANY),
)

# Groups of input columns that are sourced together, and so would be dropped together.
FEATURE_BLOCKS = {
    "cycles": CYCLE_FEATURES,
    "packaging": PACKAGING_FEATURES,
    "rate": (REIMBURSEMENT_RATE,),
    "categories": CATEGORICAL_FEATURES,
    INGREDIENT: (INGREDIENT,),
    COMPANY: (COMPANY,),
}
