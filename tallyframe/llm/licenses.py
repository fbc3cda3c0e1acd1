"""License notices found by conditional compression.

A block of text that holds a known notice becomes much smaller when it is
compressed with that notice as a dictionary. The text around each mention of a
license is compressed once plainly and once per template. Templates that reduce it
enough are compared with the wording at that place, and the differences are kept.
Line breaks and comment marks count as white space.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: License id and the wording of one of its notices.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"{name}-{version}", f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
       f"Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for name, title, version in (
          ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
          ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
          ("AGPL", "Affero General Public License", "3.0"))),
    ("MIT", "This project is MIT licensed."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "ISC", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
        "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
        "AGPL-3.0-or-later", "CC0-1.0", "Unlicense")),
)
#: What a block must mention to be a candidate.
CUE = r"(?i)licen[sc]e|permission\W{1,40}is\W{1,40}hereby|redistribution\W{1,40}and\W{1,40}use"
#: Words that tell licenses apart. A notice that differs from a template in one of them is another license's.
TELLING = re.compile(r"[a-z]*\d.*|cc|by-.*|(?:gpl|lgpl|agpl|bsd|mit|apache|isc|mpl|cc0|unlicense)(?:-.*)?"
                     r"|gnu|general|lesser|library|affero|mozilla|eclipse|artistic|boost|academic|creative|spdx.*")
MIN_REDUCTION = 0.3
MIN_LIKENESS = 0.8

_BREAK = re.compile(r"\s*\n[\s#*/;%!<>|-]*")
_CUE = re.compile(CUE)
_TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


@dataclass(frozen=True)
class Match:
    license: str
    start: int
    end: int
    reduction: float
    likeness: float
    differences: list[str]


class LicenseScanner:
    """Compares blocks with templates; compressors are made once per task."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        import zstandard

        self.templates = templates
        self.words = [[w.lower() for w in _TOKEN.findall(text)] for _, text in templates]
        self.counts = [Counter(words) for words in self.words]
        self.cues = [sorted({len(_TOKEN.findall(text[:cue.start()])) for cue in _CUE.finditer(text)}) for _, text in templates]
        self.width = 2 * max(len(text) for _, text in templates)  # leaves room for comment marks and indents
        options = {"level": 3, "write_content_size": False, "write_checksum": False}
        self.plain = zstandard.ZstdCompressor(**options)
        self.primed = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options) for _, text in templates]

    def scan(self, text: str) -> Iterator[Match]:
        """All confirmed notices in order, except those that overlap a better one."""
        found = []
        for start, end, cues in self._windows(text):
            tokens = [(m.start() + start, m.end() + start, m[0].lower()) for m in _TOKEN.finditer(text[start:end])]
            starts, own = [t[0] for t in tokens], [t[2] for t in tokens]
            for cue in cues:
                block = text[max(0, cue - self.width):cue + self.width]
                at = max(0, bisect_right(starts, cue) - 1)
                for k, reduction, saved in self._reductions(block):
                    for place in self.cues[k]:
                        match = self._compare(own, at - place, k)
                        if match:
                            first, last, likeness, changes = match
                            found.append((likeness, saved, Match(self.templates[k][0], tokens[first][0], tokens[last - 1][1],
                                                                 reduction, likeness, changes)))
        chosen: list[Match] = []
        taken_from: list[int] = []
        for _, _, match in sorted(found, key=lambda f: f[:2], reverse=True):
            at = bisect_right(taken_from, match.start)
            if (at == 0 or chosen[at - 1].end <= match.start) and (at == len(chosen) or match.end <= chosen[at].start):
                chosen.insert(at, match)
                taken_from.insert(at, match.start)
        yield from chosen

    def _windows(self, text: str) -> Iterator[tuple[int, int, list[int]]]:
        """Stretches around cues, wide enough for the longest template, with their cues; overlapping ones are joined."""
        start, end, cues = 0, -1, []
        for cue in _CUE.finditer(text):
            low, high = max(0, cue.start() - self.width), min(len(text), cue.end() + self.width)
            if cues and low > end:
                yield start, end, cues
                cues = []
            if not cues:
                start = low
            end = high
            cues.append(cue.start())
        if cues:
            yield start, end, cues

    def _reductions(self, block: str) -> Iterator[tuple[int, float, int]]:
        """Templates that make ``block`` small enough: number, share of the size saved, and bytes saved."""
        data = _BREAK.sub(" ", block).lower().encode("utf-8", "surrogatepass")
        size = len(self.plain.compress(data))
        for k, primed in enumerate(self.primed):
            saved = size - len(primed.compress(data))
            # What the template could save at most is about its own size.
            reduction = saved / min(size, len(self.templates[k][1]))
            if reduction >= MIN_REDUCTION:
                yield k, reduction, saved

    def _compare(self, own: list[str], begin: int, k: int) -> tuple[int, int, float, list[str]] | None:
        """The notice of template ``k`` that begins near word ``begin``: its words, likeness and differences."""
        words = self.words[k]
        slack = 1 + len(words) // 4
        low = max(0, begin - slack)
        near = own[low:max(0, begin + len(words) + slack)]
        if 2 * (self.counts[k] & Counter(near)).total() < MIN_LIKENESS * len(words):
            return None
        matcher = SequenceMatcher(None, near, words, autojunk=False)
        runs = [m for m in matcher.get_matching_blocks() if m.size]
        if not runs:
            return None
        # A changed word at either end belongs to the notice too.
        first = max(0, runs[0].a - runs[0].b)
        last = min(len(near), runs[-1].a + len(words) - runs[-1].b)
        likeness = 2 * sum(m.size for m in runs) / (last - first + len(words))
        if likeness < MIN_LIKENESS:
            return None
        matcher.set_seq1(near[first:last])
        changed = [(words[b1:b2], near[first + a1:first + a2]) for tag, a1, a2, b1, b2 in matcher.get_opcodes() if tag != "equal"]
        if any(TELLING.fullmatch(word) for pair in changed for side in pair for word in side):
            return None
        changes = [f"{' '.join(old)} -> {' '.join(new)}" for old, new in changed]
        return low + first, low + last, likeness, changes


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license notice in the whole texts of ``docs``.

    Columns: the id, ``license``, ``start`` and ``end`` (characters of the text),
    ``reduction`` (share of the size saved by the template), ``likeness`` (1: same
    words) and ``differences`` ("template words -> words found"). Texts that are
    null, empty or mention no license give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates)
        for batch in batches:
            rows = [(doc_id, m) for doc_id, text in zip(batch.column("id"), batch.column("text").to_pylist())
                    for m in scanner.scan(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0].as_py() for r in rows], batch.schema.field("id").type), pa.array([m.license for _, m in rows], pa.string()),
                 pa.array([m.start for _, m in rows], pa.int64()), pa.array([m.end for _, m in rows], pa.int64()),
                 pa.array([m.reduction for _, m in rows], pa.float64()), pa.array([m.likeness for _, m in rows], pa.float64()),
                 pa.array([m.differences for _, m in rows], pa.list_(pa.string()))],
                names=[id_col, "license", "start", "end", "reduction", "likeness", "differences"])

    candidates = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(CUE))
    kind = candidates.schema["id"].dataType.simpleString()
    return candidates.mapInArrow(scan, f"`{id_col}` {kind}, license string, start bigint, end bigint, reduction double, "
                                       "likeness double, differences array<string>")
