"""Schemas for the four hospital feeds and the tables built from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Default cutoff for jobs that compare an earlier load, or a training period, with later data.
DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)
CUTOFF_DAY = DEFAULT_CUTOFF.date()


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """The name and schema of a source file feed.

    `types` maps the columns, in header order with the business key first, to their silver SQL
    types. Bronze stores all of them as strings.
    """

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def header(self) -> str:
        return ",".join(self.types)

    @property
    def text_types(self) -> dict[str, str]:
        return dict.fromkeys(self.types, "string")

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"


VISIT = Feed(
    "visit",
    {
        "visit_id": "string",
        "patient_id": "string",
        "hospital_id": "string",
        "admission_date": "date",
        "discharge_date": "date",
        "diagnosis_code": "string",
        "cost": MONEY_TYPE,
    },
)
PATIENT = Feed(
    "patient",
    {
        "patient_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "dob": "date",
        "city": "string",
    },
)
HOSPITAL = Feed(
    "hospital",
    {
        "hospital_id": "string",
        "hospital_name": "string",
        "city": "string",
        "bed_count": "int",
    },
)
DIAGNOSIS = Feed("diagnosis", {"diagnosis_code": "string", "diagnosis_desc": "string"})

DIMENSION_FEEDS = (PATIENT, HOSPITAL, DIAGNOSIS)
FEEDS = (VISIT, *DIMENSION_FEEDS)

NAME_DIGEST = "patient_first_last_name_masked"

CATEGORY_TYPES = {"diagnosis_desc": "string", "diagnosis_category": "string"}

FACT_TYPES = {
    "diagnosis_code": "string",
    "hospital_id": "string",
    "patient_id": "string",
    "visit_id": "string",
    "admission_date": "date",
    "discharge_date": "date",
    "cost": MONEY_TYPE,
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "dob": "date",
    "patient_city": "string",
    NAME_DIGEST: "string",
    "hospital_name": "string",
    "hospital_city": "string",
    "bed_count": "int",
    "diagnosis_desc": "string",
}

KPI_TYPES = {
    "hospital_id": "string",
    "hospital_name": "string",
    "diagnosis_desc": "string",
    "total_visits": "bigint",
    "total_readmissions": "bigint",
    "readmission_rate": "double",
    "total_cost": MONEY_TOTAL_TYPE,
    "avg_cost": "double",
}
