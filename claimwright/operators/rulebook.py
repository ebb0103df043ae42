"""Deployment-specific validation settings that extend the standard rules."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimwright.operators.cleaning import normalize_sender_formats
from claimwright.operators.row_rules import ERROR, WARNING, RowRule, standard_rules
from claimwright.operators.verdicts import KNOWN_STATUSES


@dataclass(frozen=True)
class Rulebook:
    """Configuration for validation jobs. The default applies the standard rules unchanged.

    Records are normalized using ``null_words`` and ``date_formats`` before validation and curation.
    With ``load_partial_files``, folder ingestion also curates the usable data from files that fail
    only schema validation.
    """

    date_formats: Sequence[str] = ()
    null_words: Sequence[str] = ()
    statuses: Sequence[str] = KNOWN_STATUSES
    custom_rules: Sequence[RowRule] = ()
    load_partial_files: bool = False

    def __post_init__(self) -> None:
        if unknown_severities := {rule.severity for rule in self.custom_rules} - {
            ERROR,
            WARNING,
        }:
            raise ValueError(
                f"A rule's severity is {ERROR} or {WARNING}, not {', '.join(sorted(unknown_severities))}"
            )

    @classmethod
    def load(cls, path: str | Path) -> "Rulebook":
        """Load a rulebook from a TOML file keyed by field name. A custom rule's ``violated`` is a SQL predicate."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        rules = [
            RowRule(**rule | {"violated": expr(rule["violated"])})
            for rule in settings.pop("custom_rules", [])
        ]
        return cls(**settings, custom_rules=rules)

    def row_rules(self, today: date) -> list[RowRule]:
        return [*standard_rules(today), *self.custom_rules]

    def translate(self, rows: DataFrame) -> DataFrame:
        return normalize_sender_formats(rows, self.date_formats, self.null_words)

    def translate_nulls(self, rows: DataFrame) -> DataFrame:
        """Normalize null placeholders only. With ``translate``, Spark converts dates even when they are unused."""
        return normalize_sender_formats(rows, null_words=self.null_words)


STANDARD_RULEBOOK = Rulebook()
