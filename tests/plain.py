"""The cleaning and typing of employee rows in plain Python, row by row, for comparison."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

from tablewright.spec import FEED_COLUMNS, MISSING_MARKERS

NUMBER = re.compile(r"[ \t\n\x0b\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
DATES = [
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
    (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"), (r"(\d{1,2})-(\d{1,2})-(\d{4})", "mdy"), (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"),
    (r"(\d{4})(\d{2})(\d{2})", "ymd"), (r"([A-Za-z]+) (\d{1,2}), (\d{4})", "mdy"),
    (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", "dmy"), (r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", "dmy"),
]


def marked(row: dict) -> dict:
    return row | {c: None if row[c] in MISSING_MARKERS else row[c] for c in FEED_COLUMNS}


def number(text: str | None) -> float | None:
    found = NUMBER.fullmatch(text or "")
    return float(found[1]) if found else None


def date(text: str | None) -> datetime.date | None:
    text = re.sub(r"[T ][0-9]{1,2}:[0-9]{2}.*$", "", (text or "").strip())
    for pattern, order in DATES:
        if found := re.fullmatch(pattern, text, re.ASCII):
            part = dict(zip(order, found.groups()))
            month = part["m"].lower()
            names = {m: i for names in (MONTHS, FULL_MONTHS) for i, m in enumerate(names, 1)}
            try:
                return datetime.date(int(part["y"]), names.get(month) or int(month), int(part["d"]))
            except ValueError:
                continue
    return None


def whole(x: float | None) -> int | None:
    return int(x) if x is not None and -(2**31) - 1 < x < 2**31 else None


def money(x: float | None) -> Decimal | None:
    if x is None:
        return None
    cents = Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return cents if abs(cents) < 10**10 else None


def first_rows(rows: list[dict], key) -> list[dict]:
    first: dict = {}
    for row in sorted(rows, key=lambda r: r["load_id"]):
        first.setdefault(key(row), row)
    return list(first.values())


def valid(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["department"] in ("Sales", "Support", "Marketing") and r["employee_id"] is not None and r["name"] is not None]


def repaired(row: dict) -> dict:
    out = row | {c: number(row[c]) for c in ("age", "years_of_experience", "salary", "performance_rating", "total_sales", "support_rating")}
    for c in ("performance_rating", "support_rating"):
        out[c] = out[c] if out[c] is not None and 1 <= out[c] <= 5 else None
    out["age"] = out["age"] if (out["age"] or 0) > 0 else None
    out["salary"] = out["salary"] if (out["salary"] if out["salary"] is not None else -1) >= 0 else None
    country = row["country"]
    out["country"] = None if country is None else re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), country.strip())
    return out | {"date_of_joining": date(row["date_of_joining"])}


def typed(clean: dict) -> dict:
    row = clean | {c: whole(clean[c]) for c in ("age", "years_of_experience", "performance_rating", "support_rating")}
    row |= {"employee_id": whole(number(clean["employee_id"])), "salary": money(clean["salary"]), "total_sales": money(clean["total_sales"])}
    broken = {
        "id_invalid": row["employee_id"] is None,
        "age_range": clean["age"] is not None and not 0 < (row["age"] or 0) < 100,
        "experience_range": clean["years_of_experience"] is not None and (row["years_of_experience"] is None or row["years_of_experience"] < 0),
        "salary_range": clean["salary"] is not None and row["salary"] is None,
        "sales_range": row["department"] == "Sales" and clean["total_sales"] is not None and (row["total_sales"] is None or row["total_sales"] < 0),
    }
    return row | {"violations": sorted(k for k, v in broken.items() if v)}


def typed_rows(rows: list[dict]) -> list[dict]:
    """The typed rows of a load of ``rows``."""
    return [typed(repaired(r)) for r in valid(first_rows([marked(r) for r in rows], lambda r: r["employee_id"]))]


def employees(rows: list[dict]) -> list[dict]:
    """The published employees of a load of ``rows``, with all their fields."""
    return first_rows([r for r in typed_rows(rows) if not r["violations"]], lambda r: r["employee_id"])
