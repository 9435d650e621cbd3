"""Versioned monthly files. Each published version of a month is called an issue."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.schema import ISSUE, MONTH
from farebook.sources.months import in_months


def is_issue_in(issue_by_month: Mapping[str, int]) -> Column:
    """Build a filter for one issue per month. Unlike a join with the listing, it is pushed down."""
    predicate = F.lit(False)
    for issue in sorted(set(issue_by_month.values())):
        months = [
            month for month, issue_no in issue_by_month.items() if issue_no == issue
        ]
        predicate |= (F.col(ISSUE) == issue) & in_months(months)
    return predicate


@dataclass(frozen=True)
class Issues:
    """The issue manifest and trip data. Each issue is a full snapshot of a month and may be empty.

    ``listing`` has ``file_month``, ``issue_no`` and ``published_at``. ``first`` holds the trips from
    issue 1 of each month, and ``later`` holds those from later issues, with their ``issue_no``.
    """

    listing: DataFrame
    first: DataFrame
    later: DataFrame

    def first_trips(self) -> DataFrame:
        """Return the trips as originally published, with ``issue_no`` set to 1."""
        return self.first.withColumn(ISSUE, F.lit(1))

    def all_trips(self) -> DataFrame:
        """Return the trips from all issues, each with its ``issue_no``."""
        return self.first_trips().unionByName(self.later.filter(F.col(ISSUE) > 1))

    def trips_of(self, issue_by_month: Mapping[str, int]) -> DataFrame:
        """Return the trips from the specified issue of each given month."""
        return self.all_trips().filter(is_issue_in(issue_by_month))

    def current_trips(self) -> DataFrame:
        """Return the trips from the latest issue of each month."""
        latest = self.latest_reissues()
        return (
            self.first_trips()
            .filter(~in_months(latest))
            .unionByName(self.trips_of(latest))
        )

    def latest_reissues(self) -> dict[str, int]:
        """Collect the latest issue number of each reissued month (at most one entry per month)."""
        latest = self.listing.filter(F.col(ISSUE) > 1).groupBy(MONTH).agg(F.max(ISSUE))
        return {month: issue for month, issue in latest.collect()}
