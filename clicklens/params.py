"""Task parameters shared by the batch jobs.

An empty or ``None`` filter switches its condition off, as in the task
configuration of the original jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


class InvalidParameters(ValueError):
    """Raised before any work is done when task parameters do not make sense."""


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise InvalidParameters(f"not a yyyy-MM-dd date: {value!r}") from exc


def _as_age(value):
    if value is None or value == "":
        return None
    if isinstance(value, bool):
        raise InvalidParameters(f"age bound is not an integer: {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if text.lstrip("+-").isdigit():
        return int(text)
    raise InvalidParameters(f"age bound is not an integer: {value!r}")


@dataclass(frozen=True)
class TaskParams:
    """Parameters of the session, page and area jobs.

    ``start_date``/``end_date`` bound the action ``date``; the session jobs
    exclude both ends, the page and area jobs include both.
    """

    start_date: dt.date = dt.date(2026, 5, 1)
    end_date: dt.date = dt.date(2026, 5, 28)
    start_age: int | None = 20
    end_age: int | None = 50
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    target_page_flow: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    sample_budget: int = 100
    sample_seed: int = 42
    top_categories: int = 10
    top_sessions: int = 10
    top_products: int = 3
    extra: dict = field(default_factory=dict, compare=False)

    @classmethod
    def of(cls, **kwargs) -> "TaskParams":
        """Build validated parameters from loose values (strings, lists)."""
        values = dict(kwargs)
        for key in ("start_date", "end_date"):
            if key in values:
                values[key] = _as_date(values[key])
        for key in ("start_age", "end_age"):
            if key in values:
                values[key] = _as_age(values[key])
        for key in ("professionals", "cities", "keywords"):
            if key in values:
                values[key] = tuple(str(v) for v in (values[key] or ()))
        if "category_ids" in values:
            values["category_ids"] = tuple(int(v) for v in (values["category_ids"] or ()))
        if "target_page_flow" in values:
            flow = values["target_page_flow"]
            if isinstance(flow, str):
                flow = [p for p in flow.split(",") if p.strip()]
            values["target_page_flow"] = tuple(int(p) for p in flow)
        if values.get("sex") == "":
            values["sex"] = None
        params = cls(**values)
        params.validate()
        return params

    def validate(self) -> None:
        if not isinstance(self.start_date, dt.date) or not isinstance(self.end_date, dt.date):
            raise InvalidParameters("start_date and end_date must be dates")
        if self.end_date < self.start_date:
            raise InvalidParameters(f"end_date {self.end_date} is before start_date {self.start_date}")
        for bound in (self.start_age, self.end_age):
            if bound is not None and (isinstance(bound, bool) or not isinstance(bound, int)):
                raise InvalidParameters(f"age bound is not an integer: {bound!r}")
        if len(self.target_page_flow) < 2:
            raise InvalidParameters("the target page flow needs at least two pages")
        for name in ("sample_budget", "top_categories", "top_sessions", "top_products"):
            if getattr(self, name) < 0:
                raise InvalidParameters(f"{name} must not be negative")

    def with_dates(self, start, end) -> "TaskParams":
        from dataclasses import replace

        return replace(self, start_date=_as_date(start), end_date=_as_date(end))


DEFAULT_PARAMS = TaskParams()
