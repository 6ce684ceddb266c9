"""Patient timelines and the readmission rule.

A timeline holds all visits of one patient, across hospitals and diagnoses; visits with a null
patient id form a single timeline. A visit is a readmission if it begins at most 30 days after
the previous visit's discharge. This includes same-day returns and overlapping stays.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, when, year

from wardline.operators.lookups import lookup_join
from wardline.operators.scans import Scan, lead, previous, scan
from wardline.operators.sizing import materialize

READMISSION_DAYS = 30
READMISSION_FLAG_COLUMN = "is_readmission_30d"
GAP_DAYS_COLUMN = "days_since_last_visit"

# Maximum plausible yearly admissions per person. Ids above this are treated as shared placeholders.
MAX_YEARLY_VISITS = 150

# Sort by every column, so only identical visits tie and results never depend on input row order.
TIMELINE_ORDER = (
    "admission_date",
    "visit_id",
    "discharge_date",
    "hospital_id",
    "diagnosis_code",
    "cost",
)


def days_since_discharge() -> Column:
    """Return the number of days from a visit's `previous_discharge` to its admission."""
    return datediff("admission_date", "previous_discharge")


def readmission_flag(gap_days: Column, days: int = READMISSION_DAYS) -> Column:
    """Return 1 if `gap_days` is at most `days`, or 0 if it is greater or null."""
    return when(gap_days <= days, 1).otherwise(0)


def find_placeholder_ids(
    visits: DataFrame, max_yearly_visits: int = MAX_YEARLY_VISITS
) -> DataFrame:
    """Return the patient ids with more than `max_yearly_visits` visits in any calendar year."""
    yearly_counts = visits.groupBy("patient_id", year("admission_date")).count()
    return (
        yearly_counts.filter(col("count") > max_yearly_visits)
        .select("patient_id")
        .distinct()
    )


@dataclass(frozen=True)
class Timelines:
    """Window operations over visits, partitioned by patient and ordered chronologically.

    `visits` must contain complete timelines: filter by hospital or diagnosis only afterwards.
    `ties` lists tiebreaker columns for otherwise identical visits. See `scan` for `spread_like`.
    `patients` has one row per id, with columns that are added to the visits after sorting.
    """

    visits: DataFrame
    spread_like: DataFrame | None = None
    ties: tuple[str, ...] = ()
    patients: DataFrame | None = None

    def identified(self) -> Timelines:
        """Exclude visits with a null patient id."""
        return self._keeping(lambda df: df.filter("patient_id IS NOT NULL"))

    def of_people(self) -> Timelines:
        """Exclude null and placeholder patient ids, so each timeline belongs to one person."""
        identified = self.identified()
        placeholder_ids = materialize(
            find_placeholder_ids(identified.visits).withColumn("_shared", lit(True))
        )

        def exclude_placeholders(df: DataFrame) -> DataFrame:
            joined = lookup_join(
                df, placeholder_ids, ["patient_id"], spread_like=identified.spread_like
            )
            return joined.filter("_shared IS NULL").drop("_shared")

        return identified._keeping(exclude_placeholders)

    def _keeping(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Filter `visits` and `spread_like`, so excluded ids do not distort hot key detection."""
        spread_like = None if self.spread_like is None else filter_fn(self.spread_like)
        return replace(self, visits=filter_fn(self.visits), spread_like=spread_like)

    def along(self, then: Mapping[str, Scan] | None = None, **scans: Scan) -> DataFrame:
        """Add window columns computed from each patient's preceding or following visits."""
        sort_cols = (*TIMELINE_ORDER, *self.ties)
        partition_cols = ["patient_id"]
        return scan(
            self.visits,
            partition_cols,
            sort_cols,
            scans,
            self.spread_like,
            then,
            self.patients,
        )

    def flagged(
        self,
        days: int = READMISSION_DAYS,
        then: Mapping[str, Scan] | None = None,
        **extra_scans: Scan,
    ) -> DataFrame:
        """Add `previous_discharge`, the days since that discharge and the readmission flag.

        `extra_scans` are computed in the same pass. Scans in `then` may use `days_since_discharge`.
        """
        return self.along(
            then, previous_discharge=previous("discharge_date"), **extra_scans
        ).withColumns(
            {
                GAP_DAYS_COLUMN: days_since_discharge(),
                READMISSION_FLAG_COLUMN: readmission_flag(days_since_discharge(), days),
            }
        )

    def outcomes(
        self, then: Mapping[str, Scan] | None = None, **extra_scans: Scan
    ) -> DataFrame:
        """Extend `flagged` with `readmitted`: the next visit's flag, or 0 for the last visit."""
        flagged = self.flagged(
            then=then, next_admission=lead("admission_date"), **extra_scans
        )
        return flagged.withColumn(
            "readmitted", readmission_flag(datediff("next_admission", "discharge_date"))
        )
