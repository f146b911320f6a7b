"""Detect short license notices, tolerating typos, line re-wrapping and OCR errors.

Texts and notices are normalized to lowercase words separated by single spaces. A notice that allows
k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. An Aho-Corasick
automaton finds all seeds in one pass, and fuzzy matching runs only around those hits. No shuffle is
required.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trusswork.llm.frames import annotate_with_kernel
from trusswork.llm.kernels.arrays import counts_to_offsets
from trusswork.llm.kernels.texts import ALPHANUMERIC, TokenizedTexts, text_batch_slices

_MIN_SEED_LENGTH = 4

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum byte-level edit distance for a match.

    The ``fixed`` words must match exactly, because a single edit could change their meaning.
    """

    label: str
    text: str
    max_edits: int = 0
    fixed: str = ""


# Maps the SPDX identifier prefixes of common licenses to their labels.
_SPDX_NAMES = {
    **{
        name: name
        for name in (
            "mit",
            "apache",
            "bsd",
            "gpl",
            "lgpl",
            "agpl",
            "mpl",
            "epl",
            "isc",
            "cc0",
        )
    },
    **{f"cc by {term}": f"cc-by-{term}" for term in ("sa", "nc", "nd")},
    **{f"cc by {version}": "cc-by" for version in range(1, 5)},
    "unlicense": "public-domain",
}
_LICENSE_ACRONYMS = ("gpl", "lgpl", "agpl", "mpl", "epl")

# Standard short notices for common licenses. Short names must match exactly to avoid false positives.
COMMON_NOTICES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 2, fixed="mit"),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 5
    ),
    LicenseNotice("apache", "apache license", 1, fixed="apache"),
    LicenseNotice("apache", "licensed under the apache license", 4, fixed="apache"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2, fixed="lesser"),
    LicenseNotice("agpl", "affero general public license", 2, fixed="affero"),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("proprietary", "all rights reserved", 2, fixed="rights reserved"),
    *(
        LicenseNotice(name, f"under the {name} license", 2, fixed=name)
        for name in _LICENSE_ACRONYMS
    ),
    *(
        LicenseNotice(label, f"spdx license identifier {name}", 2, fixed=name)
        for name, label in _SPDX_NAMES.items()
    ),
)


def find_notices(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = COMMON_NOTICES,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row and add ``n_words`` and an array of matched ``notices``.

    Each match contains its ``label``, ``notice``, minimum edit distance (``edits``), ``similarity`` (at
    most 1), the zero-based index of its first ``word``, and a word-aligned, half-open span ``start``,
    ``end`` in code points. Words are runs of digits, ASCII letters and non-ASCII characters. All exact
    matches are reported. A fuzzy match is dropped if it overlaps a better match of the same notice (ties
    go to the earlier one), or if another notice covers all of its words with fewer edits.

    Null or empty text has no words and no matches. Rows are scanned independently, so duplicate rows
    and empty inputs need no special handling. Existing columns with the output names are overwritten.
    """
    return annotate_with_kernel(
        docs, text_col, _LicenseScanner.of(notices).scan, _FINDINGS_TYPE
    )


class _Match(NamedTuple):
    """A notice match that sorts best first. ``first`` and ``last`` are inclusive word indices."""

    edits: int
    first: int
    last: int
    notice: int


@dataclass(frozen=True)
class _LicenseScanner:
    """Notice matcher. ``forms`` and ``fixed`` are normalized; ``seeds`` maps seeds to notices and offsets."""

    notices: Sequence[LicenseNotice]
    forms: Sequence[str]
    fixed: Sequence[str]
    seeds: ahocorasick.Automaton

    @classmethod
    def of(cls, notices: Sequence[LicenseNotice]) -> _LicenseScanner:
        notices, seed_index, automaton = (
            list(dict.fromkeys(notices)),
            defaultdict(list),
            ahocorasick.Automaton(),
        )
        if not notices:
            raise ValueError("there are no notices to look for")
        phrases = [
            _normalize_words(TokenizedTexts.of(pa.array([notice.text]), ALPHANUMERIC))
            for notice in notices
        ]
        for notice_idx, (notice, phrase) in enumerate(zip(notices, phrases)):
            n_seeds = notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase) // _MIN_SEED_LENGTH:
                raise ValueError(
                    f"{notice.text!r} is too short for {notice.max_edits} edits"
                )
            for start, end in itertools.pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((notice_idx, end - 1))
        for seed, postings in seed_index.items():
            automaton.add_word(seed, postings)
        automaton.make_automaton()
        fixed = [
            _normalize_words(TokenizedTexts.of(pa.array([notice.fixed]), ALPHANUMERIC))
            for notice in notices
        ]
        return cls(notices, phrases, fixed, automaton)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [
                row
                for batch in text_batch_slices(texts)
                for row in self._scan(texts[batch])
            ],
            _FINDINGS_TYPE,
        )

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple]]]:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        normalized = _normalize_words(words)
        space_offsets = counts_to_offsets(words.sizes + 1)
        row_offsets = counts_to_offsets(words.counts)
        for row_idx, (start, stop) in enumerate(
            itertools.pairwise(row_offsets.tolist())
        ):
            text = normalized[space_offsets[start] : space_offsets[stop] + 1]
            matches = _best(
                self._verified(
                    text, space_offsets[start : stop + 1] - space_offsets[start]
                )
            )
            yield stop - start, (
                list(self._described(matches, texts.slice(row_idx, 1)))
                if matches
                else []
            )

    def _verified(self, text: str, space_offsets: np.ndarray) -> Iterator[_Match]:
        """Verify each seed hit against its notice, trying increasing edit distances."""
        seed_hits = self.seeds.iter(text)
        for notice_idx, start in {
            (i, end - offset) for end, postings in seed_hits for i, offset in postings
        }:
            phrase = self.forms[notice_idx]
            for edits in range(self.notices[notice_idx].max_edits + 1):
                pattern = (
                    f"(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}"
                )
                window_start = max(0, start - edits)
                window_end = start + len(phrase) + edits
                if match := regex.search(
                    pattern, text, pos=window_start, endpos=window_end
                ):
                    first_word = (
                        np.searchsorted(space_offsets, match.start() + 1, "right") - 1
                    )
                    last_word = np.searchsorted(space_offsets, match.end() - 2) - 1
                    if (
                        self.fixed[notice_idx]
                        in text[
                            space_offsets[first_word] : space_offsets[last_word + 1] + 1
                        ]
                    ):
                        yield _Match(
                            sum(match.fuzzy_counts),
                            int(first_word),
                            int(last_word),
                            notice_idx,
                        )
                    break

    def _described(self, matches: Sequence[_Match], text: pa.Array) -> Iterator[tuple]:
        words = TokenizedTexts.of(text, ALPHANUMERIC)
        char_offsets = counts_to_offsets(
            np.frombuffer(words.data, dtype=np.uint8) >> 6 != 0b10
        )
        for edits, first_word, last_word, notice_idx in matches:
            start, end = char_offsets[
                [
                    words.starts[first_word],
                    words.starts[last_word] + words.sizes[last_word],
                ]
            ]
            notice = self.notices[notice_idx]
            yield notice.label, notice.text, edits, 1 - edits / len(
                self.forms[notice_idx]
            ), first_word, start, end


def _normalize_words(words: TokenizedTexts) -> str:
    """Return the words separated and surrounded by single spaces, decoded as one character per byte."""
    spaced = np.where(
        words.inside, np.frombuffer(words.data, dtype=np.uint8), np.uint8(ord(" "))
    )
    return " " + spaced[words.inside | np.roll(words.inside, 1)].tobytes().decode(
        "latin-1"
    )


def _best(matches: Iterator[_Match]) -> list[_Match]:
    """Drop fuzzy matches that a better match overlaps (same notice) or covers (other notice); sort by position."""
    selected, covered, min_edits_by_word = [], set(), {}
    for match in sorted(set(matches)):
        word_indices = range(match.first, match.last + 1)
        positions = {(match.notice, i) for i in word_indices}
        is_dominated = all(
            min_edits_by_word.get(i, match.edits) < match.edits for i in word_indices
        )
        if not match.edits or (covered.isdisjoint(positions) and not is_dominated):
            selected.append(match)
            covered |= positions
            min_edits_by_word |= {
                i: match.edits for i in word_indices if i not in min_edits_by_word
            }
    return sorted(selected, key=lambda match: (match.first, match.notice))
