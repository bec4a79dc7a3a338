"""Find licence notices in texts with a suffix automaton of licence wordings.

One automaton holds every run of words of every template. Reading a text through
it gives, at each word, the longest run ending there that some template contains.
Runs that can't grow any further are matches; matches that follow each other in the
text and in a template are chained into a span of that template, and a span that
covers enough of it is a finding. Phrases are templates that must be met in full.

Case of ASCII letters does not count. A null text is an empty text and has no words.
Runs shorter than a phrase or ``SHORTEST_MATCH`` words decide nothing, so only places
where enough neighbouring words follow each other in some template are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amity.llm.saved import in_short_batches
from amity.llm.word_arrays import LETTERS_AND_DIGITS, Words, find_words, group_bounds, text_blocks

#: Names of licences as running text has them.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Wordings of public licence notices, in lower case and without signs.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on"
    " an as is basis": "apache",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
    " accompanying documentation covered by this license": "boost",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable"
    " for any damages arising from the use of this software": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "licensed under cc by": "cc",
    "this work is licensed under a creative commons attribution": "cc",
}

#: Words of a match at least, words between two matches of a span at most, and the share of a template that a span covers.
SHORTEST_MATCH = 4
LONGEST_GAP = 5
COVERED = 0.8

FOUND = (
    "doc_id long, n_words long, places array<struct<label string, first_word long>>, "
    "spans array<struct<label string, first_word long, n_words long, coverage double>>"
)


class SuffixAutomaton:
    """Every run of symbols of some sequences, as states with one transition for each next symbol."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, the sequences and positions at which its runs end.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, symbol in enumerate(sequence):
                last = self._extend(last, symbol)
                self.ends[last].add((number, position))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(dict(following))
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of the runs of ``state`` with ``symbol`` behind them, parted from longer ones if need be."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol)
        return new

    def matches(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """At each symbol the state and length of the longest run that ends there."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield state, length


class Match(NamedTuple):
    """Words that a text and a template share: where they start in each, and how many."""

    template: int
    in_template: int
    in_text: int
    n_words: int


class LicenseScanner:
    """Scans blocks of words for phrases and templates, both given as ``{wording: label}``."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self._labels = [*phrases.values(), *templates.values()]
        self._n_phrases = len(phrases)
        wordings = pa.array([*phrases, *templates], pa.string())
        words = next(text_blocks(wordings))
        words = find_words(words, LETTERS_AND_DIGITS, fold_case=True)
        self._known, symbols = np.unique(words.hash, return_inverse=True)
        bounds = group_bounds(words.text, len(wordings))
        self._sequences = [symbols[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self._automaton = SuffixAutomaton(self._sequences)
        # Pairs of neighbouring words in any wording, and those that end a phrase.
        self._pairs = np.zeros((len(self._known), len(self._known)), dtype=bool)
        self._phrase_ends = np.zeros_like(self._pairs)
        for number, sequence in enumerate(self._sequences):
            self._pairs[sequence[:-1], sequence[1:]] = True
            if number < self._n_phrases:
                self._phrase_ends[sequence[-2], sequence[-1]] = True

    def stretches(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Places worth reading: the first word's index in the block, and the symbols."""
        if len(words.hash) < 2:
            return
        symbol = np.minimum(np.searchsorted(self._known, words.hash), len(self._known) - 1)
        known = self._known[symbol] == words.hash
        both = known[:-1] & known[1:] & (words.text[:-1] == words.text[1:])
        paired = both & self._pairs[symbol[:-1], symbol[1:]]
        edges = np.flatnonzero(np.diff(paired, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        phrase_ends = np.concatenate([[0], np.cumsum(paired & self._phrase_ends[symbol[:-1], symbol[1:]])])
        wanted = (ends - starts + 1 >= SHORTEST_MATCH) | (phrase_ends[ends] > phrase_ends[starts])
        for a, b in zip(starts[wanted].tolist(), ends[wanted].tolist(), strict=True):
            yield a, symbol[a : b + 1].tolist()

    def read(self, first_word: int, symbols: list[int]) -> tuple[list[tuple[str, int]], list[Match]]:
        """The phrases in a stretch, as label and first word, and its matches with templates."""
        places, matches, before = [], [], (0, 0)
        for at, (state, length) in enumerate([*self._automaton.matches(symbols), (0, 0)]):
            if before[1] >= SHORTEST_MATCH and length <= before[1]:
                for template, end in self._automaton.ends[before[0]]:
                    if template >= self._n_phrases:
                        matches.append(Match(template, end - before[1] + 1, first_word + at - before[1], before[1]))
            for number in range(self._n_phrases if length else 0):
                n = len(self._sequences[number])
                if length >= n and symbols[at - n + 1 : at + 1] == self._sequences[number]:
                    places.append((self._labels[number], first_word + at - n + 1))
            before = state, length
        return places, matches

    def spans(self, matches: list[Match]) -> list[tuple[str, int, int, float]]:
        """Chain the matches of one text: label, first word, words and the share of the template that is covered."""
        found, by_template = [], defaultdict(list)
        for match in sorted(matches, key=lambda m: (m.in_text, -m.n_words)):
            by_template[match.template].append(match)
        for template, own in by_template.items():
            chain: list[Match] = []
            for match in [*own, None]:
                last = chain[-1] if chain else None
                if last and match:
                    gap = match.in_text - last.in_text - last.n_words
                    if 0 <= gap <= LONGEST_GAP and match.in_template >= last.in_template + last.n_words:
                        chain.append(match)
                        continue
                if last:
                    coverage = sum(m.n_words for m in chain) / len(self._sequences[template])
                    if coverage >= COVERED:
                        n_words = last.in_text + last.n_words - chain[0].in_text
                        found.append((self._labels[template], chain[0].in_text, n_words, coverage))
                chain = [match] if match else []
        return sorted(found, key=lambda span: (span[1], span[0]))


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """Scan every text: its number of words, all places of phrases and all spans of templates.

    Phrases have two words or more. Words are counted from 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            counts, places, spans = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for texts in text_blocks(batch.column(1)):
                words = find_words(texts, LETTERS_AND_DIGITS, fold_case=True)
                bounds = group_bounds(words.text, len(texts.bounds) - 1)
                counts.append(np.diff(bounds))
                matches = defaultdict(list)
                for first, symbols in scanner.stretches(words):
                    text = int(words.text[first])
                    some_places, some_matches = scanner.read(first - int(bounds[text]), symbols)
                    places[texts.first_row + text] += some_places
                    matches[text] += some_matches
                for text, own in matches.items():
                    spans[texts.first_row + text] = scanner.spans(own)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(np.concatenate(counts or [np.zeros(0, dtype=np.int64)])),
                    pa.array([[dict(zip(_PLACE.names, p, strict=True)) for p in own] for own in places], pa.list_(_PLACE)),
                    pa.array([[dict(zip(_SPAN.names, s, strict=True)) for s in own] for own in spans], pa.list_(_SPAN)),
                ],
                names=["doc_id", "n_words", "places", "spans"],
            )

    return in_short_batches(docs.select("doc_id", "text")).mapInArrow(scan, FOUND)


_PLACE = pa.struct({"label": pa.string(), "first_word": pa.int64()})
_SPAN = pa.struct({"label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(), "coverage": pa.float64()})
