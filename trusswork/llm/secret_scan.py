"""Detect credentials, including those whose components look harmless in isolation.

Each pattern matches one of three roles: access identifier, secret or endpoint. A strong match is always
reported. A weak match, such as a username or a high-entropy string, is reported only if an interval
join links it to a complementary match in the same scope. A scope is a ``[section]``, or a paragraph
before the first section header. Secrets complement identifiers and endpoints, and vice versa.

Scopes never span documents, so the join runs inside the scan task and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import (
    annotate_with_kernel,
    string_column,
    unpack_row,
    pack_row,
)
from trusswork.llm.kernels.arrays import merge_spans
from trusswork.plans.snapshots import quoted

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_SECTION_HEADER = re.compile(r"^[ \t\r]*\[[^\]\n]+\][ \t\r]*\n", re.MULTILINE)
_BLANK_LINE = re.compile(r"\n[ \t\r]*(?=\n)")
_URL_USER, _URL_PASSWORD = r"""[^\s"'<>/?#:@]""", r"""[^\s"'<>/?#@]"""
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSCODE_NAMES = (
    r"\bpass|password|passwd|pwd|\bpin|(?:secret|access|private|api|auth|signing)_key"
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "value_start": pa.int64(),
        "end": pa.int64(),
        "linked_to": pa.int64(),
    }
)
_FINDINGS_TYPE = pa.struct({"secrets": pa.list_(_FINDING_TYPE)})
_MASKED_TYPE = pa.struct({"masked": pa.string()})


class CredentialPattern(NamedTuple):
    """A detection rule for one credential component. ``pattern`` must be valid in both Python and RE2.

    The value is the last capture group, or the whole match if there is none. The reported span ends with
    the value, and also starts with it if ``context`` is set. Matches are leftmost and non-overlapping.
    Values shorter than ``min_length`` or below ``min_entropy`` bits per character are then filtered
    out. A ``doubtful`` secret may just be a checksum, so it links only to identifiers.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    min_entropy: float = 0
    context: bool = False
    doubtful: bool = False


STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_length=6,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True, doubtful=True),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, rf"://({_URL_USER}+):{_URL_PASSWORD}+@", context=True
    ),
    CredentialPattern(
        "url_password", SECRET, rf"://{_URL_USER}*:({_URL_PASSWORD}+)@", context=True
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        rf"://{_URL_USER}*:{_URL_PASSWORD}+@({_URL_PASSWORD}+)",
        context=True,
    ),
    CredentialPattern(
        "passcode",
        SECRET,
        rf"""(?i:{_PASSCODE_NAMES}){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    CredentialPattern("opaque", SECRET, r"[A-Za-z0-9+/]{32,}={0,2}", min_entropy=4.3),
    CredentialPattern(
        "address", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>/?#]+"""
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]{{3,}}(?::\d+)?)",
    ),
    CredentialPattern("ip", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"),
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    max_gap: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row and add a ``secrets`` array of findings.

    Each finding contains its ``kind``, ``role``, half-open span ``start``, ``end`` and the ``value_start``
    within that span, in code points. ``linked_to`` is the start of the nearest non-overlapping
    complementary match in the same scope (ties go to the earlier one), or null. Links can span the whole
    scope unless ``max_gap`` is set. Findings are sorted by start, then by the order of ``patterns``.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows and empty
    inputs need no special handling. An existing ``secrets`` column is overwritten.
    """
    return annotate_with_kernel(
        docs, text_col, _SecretScanner(patterns, max_gap).findings, _FINDINGS_TYPE
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "<SECRET>",
    patterns: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    max_gap: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Replace the secrets and identifiers reported by :func:`find_secrets` with ``mask``.

    Endpoints are not redacted, nor are ``doubtful`` secrets with no identifier in scope. All rows and
    columns are preserved. Text with nothing to redact, including null text, is unchanged.
    """
    scanner = _SecretScanner(patterns, max_gap)
    packed_df = pack_row(docs, text=string_column(text_col))
    packed_df = annotate_with_kernel(
        packed_df, "text", lambda texts: scanner.masked(texts, mask), _MASKED_TYPE
    )
    redacted_row = F.col("row").withField(
        quoted(text_col), F.coalesce("masked", "text")
    )
    return unpack_row(packed_df.withColumn("row", redacted_row))


class _Finding(NamedTuple):
    kind: str
    role: str
    start: int
    value_start: int
    end: int
    linked_to: int | None


@dataclass(frozen=True)
class _SecretScanner:
    parts: Sequence[CredentialPattern]
    max_gap: int | None

    def findings(self, texts: pa.Array) -> pa.StructArray:
        rows = [([],)] * len(texts)
        for row_idx, text in self._suspects(texts):
            rows[row_idx] = (self._link(text),)
        return pa.array(rows, _FINDINGS_TYPE)

    def masked(self, texts: pa.Array, mask: str) -> pa.StructArray:
        """Return the redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
        rows = [(None,)] * len(texts)
        ambiguous_kinds = {rule.kind for rule in self.parts if rule.doubtful}

        def is_sensitive(finding: _Finding) -> bool:
            return finding.role != ENDPOINT and (
                finding.kind not in ambiguous_kinds or finding.linked_to is not None
            )

        for row_idx, text in self._suspects(texts):
            if sensitive := list(filter(is_sensitive, self._link(text))):
                starts, ends = merge_spans(
                    *np.array(
                        [(finding.value_start, finding.end) for finding in sensitive]
                    ).T
                )
                rows[row_idx] = (
                    mask.join(
                        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
                    ),
                )
        return pa.array(rows, _MASKED_TYPE)

    def _suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Prefilter in one linear pass, skipping the many texts that match no secret or strong pattern."""
        prefilter = "|".join(
            f"(?:{rule.pattern})"
            for rule in self.parts
            if rule.strong or rule.role == SECRET
        )
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            yield row_idx, texts[row_idx].as_py()

    def _candidates(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        for rule_idx, rule in enumerate(self.parts):
            for match in re.finditer(rule.pattern, text, re.ASCII):
                group = match.lastindex or 0
                if (
                    len(match[group]) >= rule.min_length
                    and _entropy(match[group]) >= rule.min_entropy
                ):
                    yield match.start(
                        group if rule.context else 0
                    ), rule_idx, *match.span(group)

    def _link(self, text: str) -> list[_Finding]:
        candidates = sorted(self._candidates(text))
        if not candidates:
            return []
        starts, rule_indices, _, ends = np.array(candidates).T
        max_gap = len(text) if self.max_gap is None else self.max_gap
        # Offset consecutive scopes by more than max_gap so the join cannot match across scopes.
        scope_offsets = np.searchsorted(_scope_boundaries(text), starts, "right") * (
            max_gap + 1
        )
        spans = np.stack([starts + scope_offsets, ends + scope_offsets], axis=1)

        roles = np.array([rule.role for rule in self.parts])[rule_indices]
        is_secret, is_id, is_endpoint = (
            roles == role for role in (SECRET, IDENTIFIER, ENDPOINT)
        )
        is_credible = (
            is_secret & ~np.array([rule.doubtful for rule in self.parts])[rule_indices]
        )
        join_masks = (
            (is_secret, is_id),
            (is_credible, ~is_secret),
            (is_id, is_secret),
            (is_endpoint, is_credible),
        )
        linked_starts = np.full(len(spans), -1)
        for left, right in join_masks:
            linked_starts[left] = np.append(starts[right], -1)[
                _find_nearest_spans(spans[left], spans[right], max_gap)
            ]
        return [
            _Finding(
                rule.kind,
                rule.role,
                start,
                value_start,
                end,
                linked_start if linked_start >= 0 else None,
            )
            for (start, rule_idx, value_start, end), linked_start in zip(
                candidates, linked_starts.tolist()
            )
            if (rule := self.parts[rule_idx]).strong or linked_start >= 0
        ]


def _scope_boundaries(text: str) -> list[int]:
    section_starts = [match.start() for match in _SECTION_HEADER.finditer(text)]
    blank_lines = _BLANK_LINE.finditer(text, 0, min(section_starts, default=len(text)))
    return [match.end() for match in blank_lines] + section_starts


def _find_nearest_spans(
    spans: np.ndarray, targets: np.ndarray, max_gap: int
) -> np.ndarray:
    """Interval join: return each span's nearest non-overlapping index in ``targets`` (sorted by start), or -1."""
    end_order = np.argsort(targets[:, 1], kind="stable")
    prev_idx = np.searchsorted(targets[end_order, 1], spans[:, 0], "right") - 1
    next_idx = np.searchsorted(targets[:, 0], spans[:, 1])
    gap_before = np.where(
        prev_idx >= 0,
        spans[:, 0] - np.append(targets[end_order, 1], 0)[prev_idx],
        max_gap + 1,
    )
    gap_after = np.where(
        next_idx < len(targets),
        np.append(targets[:, 0], 0)[next_idx] - spans[:, 1],
        max_gap + 1,
    )
    nearest_idx = np.where(
        gap_before <= gap_after, np.append(end_order, -1)[prev_idx], next_idx
    )
    return np.where(np.minimum(gap_before, gap_after) <= max_gap, nearest_idx, -1)


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
