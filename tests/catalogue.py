"""A small drug catalogue for tests. All names, prices and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright import drugs

PACK_SIZES = (5, 10, 20, 30, 60, 90)
MANUFACTURERS = (
    "Société Alba",
    "BRIO SANTÉ",
    "Cœur™ Labs",
    "Delta, Brio Santé",
    "Écho",
    "Faro Labs",
)
SUBSTANCES = (
    "ALBAZÉPINE",
    "sulfate de brimol",
    "corvex, dunol",
    "ﬁlgrine ½",
    "dunol dunol",
    "X",
)
FORMS = ("comprimé", "gélule", "sirop", "3 couches", "Gélule")

# Each entry overrides one row in both the labeled and unlabeled drug tables.
EDGE_CASE_OVERRIDES = (
    {"description": None},
    {"description": "pack nobody listed"},
    {"description": "boite de 10 comprimes"},
    {"description": "  BOÎTE\tDE\N{NO-BREAK SPACE}10\r\ncomprimés\x1f"},
    {"description": " "},
    {"pharmaceutical_companies": None},
    {"pharmaceutical_companies": 'say "hi",\nback\\slash\\'},
    {"reimbursement_rate": None},
    {"reimbursement_rate": "6.5%"},
    {"reimbursement_rate": " 065 %"},
    {"marketing_declaration_date": "2019-02-30"},
    {"marketing_declaration_date": "20190228"},
    {"marketing_authorization_date": None},
    {"dosage_form": None},
    {"dosage_form": "<unknown>"},
    {"marketing_status": "en vente "},
)
EDGE_CASE_PRICES = (None, math.nan, 0.0, -4.5, math.inf, 0.25, 0.3)


def make_drug(drug_id: str | None, **overrides) -> dict:
    """Build an unlabeled drug record from valid defaults and any ``overrides``."""
    return {
        "drug_id": drug_id,
        "description": "boîte de 10 comprimés",
        "pharmaceutical_companies": MANUFACTURERS[0],
        "reimbursement_rate": "65%",
        "marketing_declaration_date": "2020-01-15",
        "marketing_authorization_date": "2020-01-01",
        "marketing_authorization_status": "en vigueur",
        "marketing_status": "en vente",
        "approved_for_hospital_use": "oui",
        "marketing_authorization_process": "local",
        "dosage_form": FORMS[0],
        "route_of_administration": "orale",
    } | overrides


def csv_text(
    records: list[dict], columns=tuple(drugs.UNLABELED_DRUG_COLUMNS), **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write(output_dir: Path) -> None:
    rng = random.Random(7)
    labeled = _make_drugs("P", 600, rng)
    unlabeled = _make_drugs("U", 80, rng)
    for row, price in zip(labeled[100:], EDGE_CASE_PRICES):
        row["price"] = price
    labeled[200]["price"] *= 1000
    labeled += [
        labeled[50],
        labeled[50],
        labeled[51] | {"price": 99.0, "marketing_status": None},
    ]
    unlabeled[40] |= {
        "dosage_form": "never seen",
        "pharmaceutical_companies": "Newco Labs",
    }
    unlabeled[41] |= {"pharmaceutical_companies": "Newco"}
    unlabeled += [unlabeled[40], unlabeled[42]]
    tables = {
        "drugs_train": _to_arrow_table(labeled, drugs.LABELED_DRUG_COLUMNS),
        "drugs_test": _to_arrow_table(unlabeled, drugs.UNLABELED_DRUG_COLUMNS),
        "packaging": _to_arrow_table(_make_packaging(), drugs.PACKAGING_COLUMNS),
        "ingredients": _to_arrow_table(
            _make_ingredients(labeled + unlabeled, rng), drugs.INGREDIENT_COLUMNS
        ),
        "drug_deliveries": pa.Table.from_pylist(_make_deliveries(unlabeled)),
        "documents": pa.Table.from_pylist(_make_documents(rng)),
        "part": pa.Table.from_pylist(_make_parts(rng)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _to_arrow_table(rows: list[dict], column_types: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _make_drugs(prefix: str, count: int, rng: random.Random) -> list[dict]:
    rows = []
    for i in range(count):
        size = rng.choice(PACK_SIZES)
        rate = rng.choice((15, 30, 65, 100))
        manufacturer_idx = rng.randrange(len(MANUFACTURERS))
        log_price = (
            1
            + 0.6 * math.log(size)
            + rate / 80
            + manufacturer_idx / 5
            + rng.gauss(0, 0.1)
        )
        row = make_drug(
            f"{prefix}{i}",
            description=f"boîte de {size} comprimés",
            pharmaceutical_companies=MANUFACTURERS[manufacturer_idx],
            reimbursement_rate=f"{rate}%",
            marketing_declaration_date=f"{rng.randrange(2000, 2024)}-03-01",
            dosage_form=rng.choice(FORMS),
            price=round(math.exp(log_price), 2),
        )
        rows.append(
            row | (EDGE_CASE_OVERRIDES[i] if i < len(EDGE_CASE_OVERRIDES) else {})
        )
    return rows


def _make_packaging() -> list[dict]:
    defaults = dict.fromkeys(drugs.PACKAGING_FEATURES, 0.0)
    packs = [
        defaults
        | {"description": f"boîte de {size} comprimés", "count_comprime": float(size)}
        for size in PACK_SIZES
    ]
    return [
        *packs,
        packs[0] | {"description": " BOÎTE  de 5 comprimés", "count_ml": -0.0},
        packs[2] | {"count_ml": math.nan},
        packs[2] | {"count_ml": None},
        packs[3] | {"label_film": 1.0, "count_film": 2.0},
        defaults | {"description": None},
        defaults | {"description": None},
    ]


def _make_ingredients(rows: list[dict], rng: random.Random) -> list[dict]:
    ingredients = (*SUBSTANCES, None)
    return [
        {"drug_id": drug_id, "active_ingredient": rng.choice(ingredients)}
        for i, drug_id in enumerate(dict.fromkeys(row["drug_id"] for row in rows))
        for _ in range({25: 0, 26: 3, 27: 2}.get(i % 30, 1))
    ]


def _make_deliveries(records: list[dict]) -> list[dict]:
    columns = tuple(drugs.UNLABELED_DRUG_COLUMNS)
    corrected = [row | {"reimbursement_rate": "NA"} for row in records[10:30]]
    payloads = [
        csv_text(records[:30]),
        "\N{BYTE ORDER MARK}"
        + csv_text(corrected, columns[::-1], quoting=csv.QUOTE_ALL),
        csv_text(
            records[25:45] * 2 + [make_drug(None)],
            ("note", *columns),
            lineterminator="\n",
        ),
        csv_text(records[:5]) + "\r\n\nU70,short\n" + "," * len(columns) + "too long",
        csv_text(records[:5], columns[1:]),
        csv_text([]),
        None,
        "",
        csv_text(corrected[::2]),
    ]
    day_offsets = (0, 9, 9, 13, 14, 15, 16, 17, 6)
    return [
        {
            "delivery_id": delivery_id,
            "sent_at": datetime(2024, 1, 1, 23) + timedelta(day_offset),
            "csv_text": payload,
        }
        for delivery_id, (day_offset, payload) in enumerate(
            zip(day_offsets, payloads, strict=True)
        )
    ]


def _make_documents(rng: random.Random) -> list[dict]:
    def make_text(topic: int) -> str:
        common_words = [f"word{int(rng.paretovariate(0.5))}" for _ in range(20)]
        return " ".join(
            common_words + [f"Thème{topic}_{rng.randrange(4)}" for _ in range(15)]
        )

    texts = [make_text(int(30 * rng.random() ** 1.5)) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", "a b ?"]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def _make_parts(rng: random.Random) -> list[dict]:
    parts = [
        {
            "p_partkey": key,
            "p_name": f"{rng.choice(('red', 'blue'))} {rng.choice(('bolt', 'ring', 'rod'))}",
            "p_brand": rng.choice(("A", "B", None)),
            "p_type": rng.choice(("SMALL", "LARGE")),
            "p_size": key % 40,
            "p_retailprice": 10.0 + 5 * (key % 40),
        }
        for key in range(200)
    ]
    parts[0] |= {"p_name": None, "p_size": None}
    parts[1] |= {"p_retailprice": None}
    return parts
