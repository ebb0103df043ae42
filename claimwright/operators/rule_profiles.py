"""Validate raw records against a rule profile loaded from a TOML file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    explode,
    lit,
    struct,
    when,
)

from claimwright.fields import ROW_KEY
from claimwright.functions.parsing import is_above, is_below, is_full_match
from claimwright.operators.row_rules import ERROR, WARNING, with_parsed_values


@dataclass(frozen=True)
class RuleProfile:
    """Fields, formats and limits; ``config/rule_profile.toml`` explains each one."""

    required_fields: Sequence[str]
    patterns: Mapping[str, str]
    statuses: Sequence[str]
    min_amount: Decimal
    max_amount: Decimal
    warning_amount: Decimal
    max_days_ahead: int
    max_years_back: int

    @classmethod
    def load(cls, path: str | Path | None = None) -> "RuleProfile":
        """Load a profile from ``path``, defaulting to the one bundled with the package."""
        source = (
            Path(path)
            if path
            else resources.files("claimwright") / "config" / "rule_profile.toml"
        )
        return cls(
            **tomllib.loads(source.read_text(encoding="utf-8"), parse_float=Decimal)
        )


def find_profile_violations(
    rows: DataFrame, profile: RuleProfile, today: date
) -> DataFrame:
    """Return one row per record and violated rule, with the raw value. Nulls fail only required-field rules."""
    amount = col("amount")
    parsed_amount = col("parsed_amount")
    parsed_date = col("parsed_date")
    out_of_range = is_below(amount, parsed_amount, profile.min_amount) | is_above(
        amount, parsed_amount, profile.max_amount
    )
    min_date = add_months(lit(today), -12 * profile.max_years_back)
    max_date = date_add(lit(today), profile.max_days_ahead)

    violations = [
        *(
            when(col(name).isNull(), _finding(f"missing_{name}", name))
            for name in profile.required_fields
        ),
        *(
            _invalid_value_finding(
                f"format_{name}", name, ~is_full_match(col(name), pattern)
            )
            for name, pattern in profile.patterns.items()
        ),
        _invalid_value_finding(
            "amount_range", "amount", parsed_amount.isNull() | out_of_range
        ),
        _invalid_value_finding(
            "amount_warning",
            "amount",
            is_above(amount, parsed_amount, profile.warning_amount),
            WARNING,
        ),
        _invalid_value_finding(
            "date_range",
            "service_date",
            parsed_date.isNull() | ~parsed_date.between(min_date, max_date),
        ),
        _invalid_value_finding(
            "status_value", "status", ~col("status").isin(*profile.statuses)
        ),
    ]
    candidates = with_parsed_values(rows).select(
        *ROW_KEY, explode(array(*violations)).alias("finding")
    )
    return candidates.filter(col("finding").isNotNull()).select(*ROW_KEY, "finding.*")


def _invalid_value_finding(
    rule_name: str, field: str, violated: Column, severity: str = ERROR
) -> Column:
    return when(col(field).isNotNull() & violated, _finding(rule_name, field, severity))


def _finding(rule_name: str, field: str, severity: str = ERROR) -> Column:
    return struct(
        lit(rule_name).alias("rule_name"),
        lit(severity).alias("severity"),
        col(field).alias("raw_value"),
    )
