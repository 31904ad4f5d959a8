"""Auditing and failure isolation for a job's loads, so an invalid snapshot fails only its own."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from tillhouse.errors import DataValidationError, FailedLoadsError
from tillhouse.functions.casts import reporting_unfit_values
from tillhouse.plans.loading.audit import LoadAudit
from tillhouse.plans.loading.outcomes import LoadOutcome, build_failure_outcome
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import Target

log = logging.getLogger(__name__)


class LoadAttempt:
    """Context manager that audits the loads of a set of targets.

    The audit table is always updated on exit. If the block completes normally but any snapshot
    failed validation, `FailedLoadsError` is raised on exit.

    Attributes:
        number: The 1-based attempt number for this warehouse.
    """

    def __init__(self, warehouse: Warehouse, targets: Sequence[Target]) -> None:
        self._warehouse = warehouse
        self._targets = targets
        self._audit = LoadAudit(warehouse)
        self._failures: list[LoadOutcome] = []
        self.number = self._audit.begin_attempt()

    def __enter__(self) -> LoadAttempt:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._audit.catch_up(self._targets, self._failures)
        if self._failures and not exc_type:
            messages = (
                f"{f.load_name} at {f.snapshot_ts}: {f.message}" for f in self._failures
            )
            raise FailedLoadsError("; ".join(sorted(messages)))

    @contextmanager
    def delivering(
        self,
        targets: Sequence[Target],
        snapshot_ts: datetime,
        count_rows: Callable[[], int],
    ) -> Iterator[None]:
        """Catch a snapshot's validation error, record a failed load per target and continue."""
        try:
            with reporting_unfit_values():
                yield
        except DataValidationError as error:
            source_row_count = count_rows()
            for target in targets:
                log.error("%s failed at %s: %s", target.load_name, snapshot_ts, error)
                table = self._warehouse.target(target)
                self._failures.append(
                    build_failure_outcome(
                        target.load_name,
                        snapshot_ts,
                        self.number,
                        error,
                        source_row_count,
                        table,
                    )
                )
