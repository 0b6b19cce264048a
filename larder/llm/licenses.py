"""Licence scan: stream files through a suffix automaton of licence templates.

All templates and short phrases share one generalised suffix automaton over
their tokens.  Streaming a text through it gives, at every word, the longest run
ending there that occurs in some template (the matching statistics).  Long runs
of one template in rising order are chained into the span of text they cover, in the way
that covers most of it, so that words which strayed in do not break a chain.  A span counts
when it covers enough of its template; of templates with much the same wording, the one
that is covered best does.  Phrases are templates too
short to chain: every place where their words stand one after the other counts.
Notices that differ in a word or two, like those of the Creative Commons licences,
are also matched whole, and the longest one at a place is the one that counts.

Words are runs of ASCII letters and digits and of non-ASCII characters; ASCII
letters match in either case.  A null or empty text has no words and no hits.
Rows are never dropped or merged, and columns other than the two named are not read.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.llm.blocks import PLAIN_WORDS, Block, text_blocks, word_hashes

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of licence notices as they stand in source files and documents.
TEMPLATES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
)

#: Conditions of the Creative Commons licences and how their names spell them.
CONDITIONS = {
    "sa": ("sharealike", "share alike"),
    "nc": ("noncommercial", "non commercial"),
    "nd": ("noderivs", "noderivatives", "no derivs", "no derivatives", "no derivative works"),
}


def creative_commons_notices() -> dict[str, str]:
    """Wordings that name a Creative Commons licence by code, full name or address, and their labels."""
    names = {"creative commons license": "cc", "creative commons licence": "cc"}
    names |= dict.fromkeys(("cc0", "creative commons zero", "creativecommons org publicdomain zero"), "cc0")
    for conditions in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        for order in permutations(conditions):
            code = " ".join(("by", *order))
            spelled = [" ".join(x) for x in product(["creative commons attribution"], *(CONDITIONS[c] for c in order))]
            wordings = [f"cc {code}", f"creative commons {code}", f"creativecommons org licenses {code}", *spelled]
            names |= dict.fromkeys(wordings, "-".join(("cc-by", *conditions)))
    openings = ("", *(f"{x}under {article}" for x in ("", "licensed ") for article in ("", "a ", "the ")))
    endings = ("", " license", " licence", " 1 0", " 2 0", " 2 5", " 3 0", " 4 0")
    # "By" may also begin the name of an author, so these two need more words to be a licence.
    return {
        f"{opening}{name}{ending}": label
        for opening, (name, label), ending in product(openings, names.items(), endings)
        if ending or not (name == "creative commons by" or (name in ("cc by", "cc0") and not opening))
    }


NOTICES = creative_commons_notices()

HITS = T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType())]))
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("label", T.StringType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("last_word", T.LongType()),
            T.StructField("coverage", T.DoubleType()),
        ]
    )
)


class SuffixAutomaton:
    """All runs of tokens that occur in any of several sequences.

    ``ends[state]`` lists (sequence, position) for every place where the
    state's runs end.
    """

    def __init__(self, sequences: list[list[int]]):
        self.following: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for position, token in enumerate(sequence):
                state = self._extend(state, token)
                self.ends[state].add((number, position))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """Give the runs of ``target`` that go through ``state`` a state of their own."""
        copy = self._new(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.following[state].get(token) == target:
            self.following[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        known = self.following[last].get(token)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, token, known)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and token not in self.following[state]:
            self.following[state][token] = new
            state = self.link[state]
        if state >= 0:
            target = self.following[state][token]
            direct = self.length[target] == self.length[state] + 1
            self.link[new] = target if direct else self._split(state, token, target)
        return new

    def step(self, state: int, matched: int, token: int) -> tuple[int, int]:
        """The longest run that ends with ``token`` after a run of ``matched`` tokens at ``state``."""
        while state > 0 and token not in self.following[state]:
            state = self.link[state]
            matched = self.length[state]
        target = self.following[state].get(token)
        return (0, 0) if target is None else (target, matched + 1)


class LicenceMatcher:
    """Finds phrases and template spans in blocks of texts."""

    def __init__(
        self,
        phrases: dict[str, str],
        notices: dict[str, str],
        templates: tuple[tuple[str, str], ...],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.min_match, self.max_gap, self.min_coverage = min_match, max_gap, min_coverage
        self.labels = [*phrases.values(), *notices.values(), *(label for label, _ in templates)]
        wording = pa.array([*phrases, *notices, *(text for _, text in templates)], pa.string())
        self.phrases, whole_ones = len(phrases), len(phrases) + len(notices)
        (block,) = text_blocks(wording, block_bytes=1 << 40)
        hashes, bounds = word_hashes(block, PLAIN_WORDS)
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes).tolist()
        sequences = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        self.sizes = [len(x) for x in sequences]
        self.automaton = SuffixAutomaton(sequences)
        # A phrase or notice ends wherever it is a suffix of what was matched, so states take over those of their links.
        self.phrase_ends: list[set[tuple[int, int]]] = [set() for _ in self.automaton.ends]
        length, link = self.automaton.length, self.automaton.link
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            own = {(p, self.sizes[p]) for p, at in self.automaton.ends[state] if p < whole_ones and at + 1 == self.sizes[p]}
            whole = {(p, size) for p, size in own if length[link[state]] < size <= length[state]}
            self.phrase_ends[state] = whole | self.phrase_ends[link[state]]
        self.template_ends = [sorted((t, at) for t, at in ends if t >= whole_ones) for ends in self.automaton.ends]

    def scan(self, tokens: list[int], first: int, hits: list, notices: list, runs: list) -> None:
        """Stream consecutive known words; add phrase places, notices and maximal runs (start, length, state)."""
        step, state, matched = self.automaton.step, 0, 0
        for place, token in enumerate(tokens, first):
            earlier, before = state, matched
            state, matched = step(state, matched, token)
            if matched <= before and before >= self.min_match:
                runs.append((place - before, before, earlier))
            for phrase, size in self.phrase_ends[state]:
                if size <= matched and phrase < self.phrases:
                    hits.append((self.labels[phrase], place - size + 1))
                elif size <= matched:
                    notices.append((self.labels[phrase], place - size + 1, place, 1.0))
        if matched >= self.min_match:
            runs.append((first + len(tokens) - matched, matched, state))

    @staticmethod
    def longest(notices: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
        """The notices that do not lie within a longer one."""
        kept: list[tuple[str, int, int, float]] = []
        for notice in sorted(notices, key=lambda x: (x[1], -x[2])):
            if not kept or notice[2] > kept[-1][2]:
                kept.append(notice)
        return kept

    def chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join runs that follow each other in both the text and a template into the spans that cover most of it."""
        spans: list[tuple[float, int, int, int]] = []
        # Chains that may go on, by template: first word, last word, place in the template, words covered.
        growing: dict[int, list[tuple[int, int, int, int]]] = {}
        for start, length, state in runs:
            end = start + length - 1
            for template, at in self.template_ends[state]:
                chains = growing.setdefault(template, [])
                best = (start, length)
                for first, last, place, covered in chains:
                    # The runs may overlap in the text; only new words of text and template count.
                    fresh = min(length, end - last)
                    if 0 < fresh <= at - place and start - last <= self.max_gap + 1 and covered + fresh > best[1]:
                        best = (first, covered + fresh)
                if best[1] >= self.min_coverage * self.sizes[template]:
                    spans.append((best[1] / self.sizes[template], best[0], end, template))
                chains[:] = [x for x in chains if start - x[1] <= self.max_gap + 1]
                chains.append((best[0], end, at, best[1]))
        kept: list[tuple[str, int, int, float]] = []
        for coverage, first, last, template in sorted(spans, key=lambda x: (-x[0], x[1] - x[2], x[1], x[3])):
            if all(last < other[1] or first > other[2] for other in kept):
                kept.append((self.labels[template], first, last, coverage))
        return kept

    def match(self, block: Block) -> tuple[np.ndarray, list[list], list[list]]:
        """Word counts, phrase places and covered spans of each text of a block."""
        hashes, bounds = word_hashes(block, PLAIN_WORDS)
        ids = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == hashes
        # Only neighbouring known words can match two tokens or more.
        breaks = np.zeros(len(hashes) + 1, dtype=bool)
        breaks[bounds] = True
        joined = known[:-1] & known[1:] & ~breaks[1:-1]
        flips = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        texts = np.searchsorted(bounds, flips[::2], side="right") - 1
        count = len(bounds) - 1
        hits: list[list] = [[] for _ in range(count)]
        notices: list[list] = [[] for _ in range(count)]
        runs: list[list] = [[] for _ in range(count)]
        for text, begin, end in zip(texts.tolist(), flips[::2].tolist(), flips[1::2].tolist(), strict=True):
            self.scan(ids[begin : end + 1].tolist(), begin - int(bounds[text]), hits[text], notices[text], runs[text])
        spans = [self.longest(x) + self.chain(y) if x or y else [] for x, y in zip(notices, runs, strict=True)]
        return np.diff(bounds), hits, [sorted(x, key=lambda span: (span[1], span[2], span[0])) for x in spans]


@lru_cache(maxsize=4)
def matcher(
    phrases: tuple, notices: tuple, templates: tuple, min_match: int, max_gap: int, min_coverage: float
) -> LicenceMatcher:
    """A worker's matcher, kept between its tasks."""
    return LicenceMatcher(dict(phrases), dict(notices), templates, min_match, max_gap, min_coverage)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 8,
    min_coverage: float = 0.8,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Licence phrases and template spans of every text.

    Columns: the id column, ``n_words``, ``phrases`` (label and first word of
    every place) and ``spans`` (label, first and last word, and the share of the
    template that is covered; 1 for a notice).  Runs shorter than ``min_match`` words are not
    chained, nor runs more than ``max_gap`` words apart.
    """
    schema = T.StructType(
        [
            docs.schema[id_col],
            T.StructField("n_words", T.LongType()),
            T.StructField("phrases", HITS),
            T.StructField("spans", SPANS),
        ]
    )
    settings = (tuple(phrases.items()), tuple(notices.items()), templates, min_match, max_gap, min_coverage)
    hit_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    span_fields = [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    span_type = pa.list_(pa.struct([*span_fields, ("coverage", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts, hits, spans = matcher(*settings).match(block)
                rows = [[dict(zip(("label", "first_word"), hit, strict=True)) for hit in x] for x in hits]
                names = ("label", "first_word", "last_word", "coverage")
                covered = [[dict(zip(names, span, strict=True)) for span in x] for x in spans]
                arrays = [
                    batch.column(0)[block.rows],
                    pa.array(counts, pa.int64()),
                    pa.array(rows, hit_type),
                    pa.array(covered, span_type),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
