"""What the command line needs to know about a job."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

Plan = Callable[..., DataFrame]


@dataclass(frozen=True)
class Job:
    """A plan, the tables that it reads, and how its result is shown as a report."""

    plan: Plan
    reads: tuple[str, ...]
    shown_by: Sequence[str]
    shown_rows: int | None
    shows_schema: bool

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.plan).splitlines()[0]

    @property
    def parameters(self) -> dict[str, inspect.Parameter]:
        """The plan's parameters after the session and the source."""
        return dict(list(inspect.signature(self.plan).parameters.items())[2:])

    def takes(self, parameter: str) -> bool:
        return parameter in self.parameters

    def in_report_order(self, result: DataFrame) -> DataFrame:
        """The result with its most telling rows first. Showing only those takes no full sort."""
        order = [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in self.shown_by
        ]
        return result.orderBy(*order) if order else result


def job(
    *reads: str,
    shown_by: Sequence[str] = (),
    shown_rows: int | None = 20,
    shows_schema: bool = False
) -> Callable[[Plan], Plan]:
    """Mark a plan as a job that can be run by its name.

    Its report has the first ``shown_rows``, or all if that is None, by the columns ``shown_by``, where ``-``
    means descending. With ``shows_schema`` it starts with the schema of the input.
    """

    def mark(plan: Plan) -> Plan:
        plan.job = Job(plan, reads, shown_by, shown_rows, shows_schema)
        return plan

    return mark
