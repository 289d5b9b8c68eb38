"""Data contracts: per-field validation rules, compiled into one projection over string records."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from logsieve.execution import compute_once
from logsieve.functions.clock import HOUR, window_start
from logsieve.functions.text import (
    is_ipv4,
    is_number,
    is_full_match,
    parse_iso_time,
    truncate,
)
from logsieve.schemas import VIOLATIONS_TYPE, quoted

VALID = "valid"


@dataclass(frozen=True)
class FieldRule:
    """Validation constraints for one field. A null or empty value can only violate ``required``.

    The ``datetime`` and ``integer`` types and the ``ipv4`` format are enforced; others are only
    informational. An integer may have a fractional part, which is truncated for the range check.
    """

    name: str
    type: str = "string"
    required: bool = False
    minimum: float | None = None
    maximum: float | None = None
    pattern: str | None = None
    format: str | None = None
    enum: tuple[str, ...] | None = None

    def violations(self, value: Column) -> Column:
        """Validate ``value`` against this rule and return an array of (field, reason) structs."""
        empty_array = array().cast(VIOLATIONS_TYPE)
        is_missing = coalesce(value, lit("")) == ""
        value_violations = concat(
            empty_array,
            *(check.otherwise(empty_array) for check in self._checks(value)),
        )
        required_violation = (
            self._violation("required") if self.required else empty_array
        )
        return when(is_missing, required_violation).otherwise(value_violations)

    def _checks(self, value: Column) -> Iterator[Column]:
        if self.type == "datetime":
            yield when(
                parse_iso_time(value).isNull(), self._violation("invalid_datetime")
            )
        if self.type == "integer":
            integer_part = truncate(value.try_cast("double"))
            yield (
                when(~is_number(value), self._violation("invalid_integer"))
                .when(integer_part < lit(self.minimum), self._violation("below_min"))
                .when(integer_part > lit(self.maximum), self._violation("above_max"))
            )
        if self.pattern is not None:
            yield when(
                ~is_full_match(value, self.pattern), self._violation("pattern_mismatch")
            )
        if self.format == "ipv4":
            yield when(~is_ipv4(value), self._violation("invalid_ipv4"))
        if self.enum is not None:
            yield when(~value.isin(*self.enum), self._violation("enum_mismatch"))

    def _violation(self, reason: str) -> Column:
        return array(struct(lit(self.name).alias("field"), lit(reason).alias("reason")))


@dataclass(frozen=True)
class Contract:
    """An ordered collection of field rules. Violations are reported in rule order."""

    rules: tuple[FieldRule, ...]

    @classmethod
    def from_definition(cls, definition: Mapping[str, Any]) -> "Contract":
        """Parse ``fields`` from the top level or the first model of a Data Contract Specification."""
        model = (
            next(iter(definition["models"].values()))
            if "models" in definition
            else definition
        )
        supported_keys = ("type", "required", "minimum", "maximum", "pattern", "format")
        rules = (
            FieldRule(
                name,
                enum=(
                    tuple(map(str, constraints["enum"]))
                    if "enum" in constraints
                    else None
                ),
                **{
                    key: constraints[key]
                    for key in supported_keys
                    if key in constraints
                },
            )
            for name, constraints in model["fields"].items()
        )
        return cls(tuple(rules))

    @property
    def fields(self) -> tuple[str, ...]:
        """The names of the fields that have a rule."""
        return tuple(rule.name for rule in self.rules)

    def amend(self, name: str, **overrides: Any) -> "Contract":
        """Return a copy of the contract with ``overrides`` applied to the named field's rule."""
        if name not in self.fields:
            raise KeyError(f"the contract has no field {name!r}")
        return Contract(
            tuple(
                replace(rule, **overrides) if rule.name == name else rule
                for rule in self.rules
            )
        )


# The web shop's endpoints and the data contract for its request log.
ENDPOINTS = ("/", "/login", "/checkout", "/api/data", "/admin")
EVENT_CONTRACT = Contract(
    (
        FieldRule("timestamp", "datetime", required=True),
        FieldRule("status_code", "integer", minimum=100, maximum=599),
        FieldRule("response_time_ms", "integer", minimum=0, maximum=60000),
        FieldRule("user_id", pattern="^usr_[a-z0-9]{8}$"),
        FieldRule("ip", format="ipv4"),
        FieldRule("endpoint", enum=ENDPOINTS),
    )
)


def with_violations(df: DataFrame, contract: Contract = EVENT_CONTRACT) -> DataFrame:
    """Add or replace the ``violations`` array and its string form, ``rejection_reason``.

    A contract field with no matching column in ``df`` is treated as null in every row.
    """
    existing_cols = set(df.columns)

    def get_string_col(name: str) -> Column:
        return (col(quoted(name)) if name in existing_cols else lit(None)).cast(
            "string"
        )

    rule_violations = [
        rule.violations(get_string_col(rule.name)) for rule in contract.rules
    ]
    validated_df = compute_once(
        df, violations=concat(array().cast(VIOLATIONS_TYPE), *rule_violations)
    )
    messages = transform(
        "violations", lambda pair: concat_ws(":", pair["field"], pair["reason"])
    )
    reason = when(is_rejected(), array_join(messages, ";")).otherwise(VALID)
    return validated_df.withColumn("rejection_reason", reason)


def is_rejected() -> Column:
    """Return whether a validated record has any violations."""
    return size("violations") > 0


def count_violations(validated_df: DataFrame) -> DataFrame:
    """Count violations by field and reason, with first-seen and last-seen timestamps."""
    violations_df = validated_df.select("received_at", inline("violations"))
    return violations_df.groupBy("field", "reason").agg(
        count("*").alias("violations"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
    )


def count_violations_hourly(validated_df: DataFrame) -> DataFrame:
    """Count violations by arrival hour, field and reason. Also supports streaming DataFrames."""
    hour_start = window_start("received_at", HOUR).alias("hour_start")
    violations_df = validated_df.select(hour_start, inline("violations"))
    return violations_df.groupBy("hour_start", "field", "reason").agg(
        count("*").alias("violations")
    )
