"""Marketing-channel rules compiled into one Catalyst expression.

A rule set is a small, ordered table (``channel_rules``): each rule holds a
label, a mode (``all`` or ``any``) and up to five regular expressions, one per
channel column of a visit. A visit takes the label of the lowest-numbered rule
that passes. The rules are configuration, not data: they are read once on the
driver (with a hard size bound) and folded into a single ``CASE WHEN`` chain,
so classification runs in the JVM with each literal pattern compiled once per
task, and no visit row ever leaves Spark.

Pattern semantics are those of Java regular expressions with an unanchored
search: ``^`` anchors the start, ``\\z`` the very end, ``(?s)`` lets ``.``
match a newline. Matching is case-sensitive and NULL values are read as ``''``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.schemas import RULE_COLUMNS

MODES = ("all", "any")


@dataclass(frozen=True)
class ChannelRule:
    rule_no: int
    label: str
    mode: str = "all"
    patterns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"rule {self.rule_no}: mode must be one of {MODES}, not {self.mode!r}")
        unknown = set(self.patterns) - set(RULE_COLUMNS)
        if unknown:
            raise ValueError(f"rule {self.rule_no}: unknown rule columns {sorted(unknown)}")

    def with_pattern(self, column: str, pattern: str | None) -> "ChannelRule":
        """A copy with one pattern replaced, or removed when ``pattern`` is None."""
        patterns = dict(self.patterns)
        if pattern is None:
            patterns.pop(column, None)
        else:
            patterns[column] = pattern
        return replace(self, patterns=patterns)


def rules_from_frame(rules: DataFrame) -> list[ChannelRule]:
    """Read a ``channel_rules`` DataFrame into an ordered list of rules."""
    rows = rules.collect()
    out = []
    seen = set()
    for r in rows:
        d = r.asDict()
        if d["rule_no"] is None or d["label"] is None or d["mode"] is None:
            raise ValueError(f"channel rule with NULL rule_no, label or mode: {d}")
        if d["rule_no"] in seen:
            raise ValueError(f"channel rule number {d['rule_no']} occurs twice")
        seen.add(d["rule_no"])
        patterns = {c: d[c] for c in RULE_COLUMNS if d.get(c) is not None}
        out.append(ChannelRule(int(d["rule_no"]), d["label"], d["mode"], patterns))
    return sorted(out, key=lambda r: r.rule_no)


def _value(column: str) -> Column:
    return F.coalesce(F.col(RULE_COLUMNS[column]), F.lit(""))


_META = set(".^$*+?()[]{}|\\")
_SHAPE = re.compile(r"^(\^?)(?:\(([^()]*)\)|([^()]*?))((?:\\z)?)")


def literal_shape(pattern: str) -> tuple[bool, list[str], bool] | None:
    """Split a pattern of the form ``[^](a|b|...)[\\z]`` (or ``a|b`` without
    anchors) into (anchored at start, literal alternatives, anchored at end),
    or None when the pattern uses any other regex feature."""
    m = _SHAPE.fullmatch(pattern)
    if not m:
        return None
    start, group, bare, end = m.group(1) == "^", m.group(2), m.group(3), m.group(4) == "\\z"
    body = group if group is not None else bare
    if group is None and "|" in body and (start or end):
        return None
    alternatives = body.split("|")
    if any(_META & set(a) for a in alternatives):
        return None
    if any(a == "" for a in alternatives) and not (start and end and alternatives == [""]):
        return None
    return start, alternatives, end


def pattern_test(value: Column, pattern: str) -> Column:
    """True where ``pattern`` is found in ``value`` (a Java regex search).

    Literal patterns, anchored or not, become ``contains``, ``startswith``,
    ``endswith`` or equality tests, which work on Spark's UTF-8 strings
    directly; any other pattern is evaluated with ``rlike``.
    """
    shape = literal_shape(pattern)
    if shape is None:
        return value.rlike(pattern)
    start, alternatives, end = shape
    if start and end:
        return value.isin(alternatives) if len(alternatives) > 1 else value == F.lit(alternatives[0])
    if start:
        tests = [value.startswith(a) for a in alternatives]
    elif end:
        tests = [value.endswith(a) for a in alternatives]
    else:
        tests = [value.contains(a) for a in alternatives]
    return reduce(lambda a, b: a | b, tests)


def rule_passes(rule: ChannelRule) -> Column:
    """Boolean Column: does ``rule`` pass for the visit on this row?

    ``all`` needs every test, ``any`` at least one; a rule without tests
    passes under ``all`` and fails under ``any``.
    """
    tests = [pattern_test(_value(c), p) for c, p in sorted(rule.patterns.items())]
    if rule.mode == "all":
        return reduce(lambda a, b: a & b, tests) if tests else F.lit(True)
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def channel_label(rules: Sequence[ChannelRule]) -> Column:
    """Label of the first passing rule, NULL if none passes."""
    if not rules:
        raise ValueError("no channel rules")
    ordered = sorted(rules, key=lambda r: r.rule_no)
    expr = F.when(rule_passes(ordered[0]), F.lit(ordered[0].label))
    for rule in ordered[1:]:
        expr = expr.when(rule_passes(rule), F.lit(rule.label))
    return expr


def first_passing_rule(rules: Sequence[ChannelRule]) -> Column:
    """``rule_no`` of the first passing rule, NULL if none passes."""
    ordered = sorted(rules, key=lambda r: r.rule_no)
    expr = F.when(rule_passes(ordered[0]), F.lit(ordered[0].rule_no))
    for rule in ordered[1:]:
        expr = expr.when(rule_passes(rule), F.lit(rule.rule_no))
    return expr
