"""A health department's cleaned feeds and the pipeline stages derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from epitally.operators import linkage
from epitally.operators.cleaning import clean_labs, clean_registry
from epitally.operators.joins import anti_join
from epitally.operators.people import DETAILS, build_line_list, summarize_people
from epitally.operators.residency import (
    Area,
    Jurisdiction,
    clean_screening,
    screening_by_jurisdiction,
)
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import PERSON_KEY
from epitally.sources.tables import Tables


@dataclass(frozen=True)
class Caseload:
    """Cleaned registry, lab and optional screening feeds. All methods are lazily evaluated.

    `within` names columns that split the caseload into independently processed groups; a
    person is then counted once per group.
    """

    registry: DataFrame
    labs: DataFrame
    screening: DataFrame | None = None
    rules: CaseRules = DEFAULT_RULES
    within: tuple[str, ...] = ()

    @classmethod
    def from_raw(
        cls,
        registry: DataFrame,
        labs: DataFrame,
        screening: DataFrame | None = None,
        rules: CaseRules = DEFAULT_RULES,
    ) -> Self:
        """Clean the raw registry and lab feeds. `screening` must already be cleaned and filtered to residents."""
        return cls(
            clean_registry(registry, rules), clean_labs(labs, rules), screening, rules
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        rules: CaseRules = DEFAULT_RULES,
        where: Column | None = None,
        screening: bool = True,
        carry: Sequence[str] = (),
    ) -> Self:
        """Read and clean the raw tables in `folder`, filtering by `where` if given and keeping the `carry` columns."""
        tables = Tables(spark, folder)

        def read_raw(name: str) -> DataFrame:
            return tables[name] if where is None else tables[name].filter(where)

        resident_tests = (
            clean_screening(read_raw("screening_raw"), tables.area(), carry)
            if screening
            else None
        )
        registry = clean_registry(read_raw("registry_raw"), rules, carry)
        labs = clean_labs(read_raw("labs_raw"), rules, carry)
        return cls(registry, labs, resident_tests, rules)

    def of(self, jurisdiction: Jurisdiction) -> Self:
        """Filter to one jurisdiction's incidents and the screening tests that match its cities and ZIP codes."""
        screening = (
            None if self.screening is None else jurisdiction.residents(self.screening)
        )
        return replace(
            self, registry=jurisdiction.own(self.registry), screening=screening
        )

    def by_jurisdiction(self, area: Area) -> Self:
        """Group the caseload by `lhj`, so each jurisdiction in `area` uses only its own rows and lookup entries."""
        return replace(
            self,
            registry=self.registry.join(area.zips, "lhj", "semi"),
            screening=(
                None
                if self.screening is None
                else screening_by_jurisdiction(self.screening, area)
            ),
            within=("lhj",),
        )

    @property
    def person_key(self) -> tuple[str, ...]:
        return (*self.within, *self.rules.person_key)

    @property
    def feed_key(self) -> tuple[str, ...]:
        """The join key for matching screening tests to registry rows."""
        return (*self.within, *PERSON_KEY)

    def screening_only(self) -> DataFrame | None:
        """Return the screening tests of people who have no registry row of any status."""
        if self.screening is None:
            return None
        return anti_join(self.screening, self.registry, self.feed_key)

    def incident_labs(self) -> DataFrame:
        """Return one row per registry row and lab report, with its `case_status`."""
        return linkage.join_labs(self.registry, self.labs, self.rules)

    def incident_tally(self, period: Column | None = None) -> DataFrame:
        """Return `incident_labs` pre-aggregated into weighted rows that preserve counts and earliest dates."""
        return linkage.join_aggregated_labs(
            self.registry, linkage.aggregate_labs(self.labs, period), self.rules
        )

    def incident_candidates(self, details: bool = True) -> DataFrame:
        """Return `incident_labs` pre-aggregated into weighted rows that also preserve all line list candidates."""
        candidate_labs = linkage.deciding_labs(
            self.labs, linkage.LAB_DETAILS if details else ()
        )
        return linkage.join_aggregated_labs(self.registry, candidate_labs, self.rules)

    def records(
        self,
        incident_rows: DataFrame,
        screening_only: DataFrame | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Union the output of any of the three `incident_*` methods with the eligible screening tests.

        Pass `screening_only` to reuse that stage if it has already been computed.
        """
        screening = self.screening
        if self.rules.registry_suppresses_screening:
            screening = (
                self.screening_only() if screening_only is None else screening_only
            )
        return linkage.union_feeds(incident_rows, screening, self.rules, carry)

    def all_records(self) -> DataFrame:
        """Return all records for every person, without pre-aggregation."""
        return self.records(self.incident_labs()).drop(linkage.WEIGHT)

    def people(self) -> DataFrame:
        """Return one row per person with counts, final status and report date. Cheaper than `line_list`."""
        return summarize_people(
            self.records(self.incident_tally()),
            self.person_key,
            self.rules.status_precedence,
        )

    def line_list(self, details: bool = True) -> DataFrame:
        """Return one record per person. Without `details`, include only the key, IDs, dates and final status."""
        candidates = self.records(self.incident_candidates(details))
        return build_line_list(
            candidates,
            self.person_key,
            DETAILS if details else (),
            self.rules.status_precedence,
        )
