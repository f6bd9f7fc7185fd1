"""Message bus consumer configuration: subject filtering and routing."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

from aliquot.functions.protobuf import ClinicalSchema
from aliquot.functions.subjects import matches_subject_filter
from aliquot.schemas import UuidNames

JSON_KINDS = ("new_request", "request_update", "sample_update")
CLINICAL_KINDS = ("clinical_release", "clinical_update")
KINDS = JSON_KINDS + CLINICAL_KINDS
IGNORED = "ignored"


@dataclass(frozen=True)
class Consumer:
    """Consumer settings: subject filter, exact subject for each message kind, and feed schemas."""

    name: str = "main"
    subject_filter: str = ">"
    new_request: str = "lab.request.new"
    request_update: str = "lab.request.update"
    sample_update: str = "lab.sample.update"
    clinical_release: str = "lab.clinical.release"
    clinical_update: str = "lab.clinical.update"
    clinical_schema: ClinicalSchema | None = None
    uuid_names: UuidNames = UuidNames()

    @property
    def routes(self) -> dict[str, str]:
        """Mapping of subject to message kind. If kinds share a subject, the first one is used."""
        routes: dict[str, str] = {}
        for kind in KINDS:
            routes.setdefault(getattr(self, kind), kind)
        return routes

    def receives(self, subject: Column) -> Column:
        """Check whether a subject matches this consumer's subject filter."""
        if self.subject_filter == ">":
            return lit(True)
        return matches_subject_filter(subject, lit(self.subject_filter))

    def kind_of(self, subject: Column) -> Column:
        """Return the message kind for a subject, or ``ignored`` if it has no route."""
        routes = create_map(
            *(lit(item) for route in self.routes.items() for item in route)
        )
        return coalesce(try_element_at(routes, subject), lit(IGNORED))

    def takes(self, subject: Column, kinds: Iterable[str]) -> Column:
        """Check whether a subject matches the filter and routes to one of ``kinds``.

        The routing predicate can be pushed down to Parquet scans.
        """
        selected_kinds = set(kinds)
        if IGNORED in selected_kinds:
            matches_kind = ~subject.isin(
                [s for s, kind in self.routes.items() if kind not in selected_kinds]
            )
        else:
            matches_kind = subject.isin(
                [s for s, kind in self.routes.items() if kind in selected_kinds]
            )
        return matches_kind & self.receives(subject)
