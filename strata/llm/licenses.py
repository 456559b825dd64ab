"""Licence notices in documents, found with a generalised suffix automaton.

The automaton holds every run of words of every licence template at once. Reading
a document word by word, it gives the matching statistics: at each word, the
longest run ending there that some template has. Long runs are then chained, in
the order of the template, into the span that the document covers of it. Of the
templates that claim a span, the one that fits best gets it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

#: Phrases that name a licence wherever they stand whole.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as licences or their authors word them. A document may quote them in part.
NOTICES = {
    "mit": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""],
    "apache-2": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""],
    "isc": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""],
    "mpl-2": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "epl-2": ["""This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at http://www.eclipse.org/legal/epl-2.0/"""],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
NOTICES["bsd-2"] = [_BSD]
NOTICES["bsd-3"] = [_BSD + """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""]
for _label, _name in [("gpl-2", "General"), ("gpl-3", "General"), ("lgpl-2.1", "Lesser General"), ("lgpl-3", "Lesser General"), ("agpl-3", "Affero General")]:
    _version = _label.split("-")[1]
    NOTICES[_label] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published
            by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.""",
    ]
for _label, _name in {"": "", "-sa": "-ShareAlike", "-nd": "-NoDerivatives", "-nc": "-NonCommercial", "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}.items():
    NOTICES[f"cc-by{_label}"] = [f"This work is licensed under a Creative Commons Attribution{_name} 4.0 International License."]

#: Shorter runs of a notice's words are left out of its chain.
LONG_MATCH = 4
#: Matches with more words between them are no longer one notice.
WIDEST_GAP = 20
#: A notice counts from this covered share of its words.
COVERED = 0.6

_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters of a text in UTF-8, A-Z in lower case."""
    return (text or b"").lower().translate(_WORD_BYTES).split()


@dataclass
class Automaton:
    """Suffix automaton of several word lists. State 0 is the start."""

    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: By state: (template, words up to its end) of all runs that end in the state.
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for `state`'s longest run and `word`, taken apart from longer runs if need be."""
        after = self.step[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._state(self.length[state] + 1, dict(self.step[after]), self.link[after])
        self.link[after] = copy
        while state >= 0 and self.step[state].get(word) == after:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, template: int, words: list[bytes]) -> None:
        last = 0
        for at, word in enumerate(words, 1):
            if word in self.step[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.step[state]:
                    self.step[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.ends[last].add((template, at))

    def finish(self) -> None:
        """Runs that end in a state also end in the states of their suffixes."""
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def matches(self, words: list[bytes]):
        """(words read, length of the longest run that ends there, its state) wherever there is one."""
        state = size = 0
        step, link, length = self.step, self.link, self.length
        for at, word in enumerate(words, 1):
            while state and word not in step[state]:
                state = link[state]
                size = length[state]
            if word in step[state]:
                state = step[state][word]
                size += 1
                yield at, size, state


def chain(runs: list[tuple[int, int, int]]) -> int:
    """Most template words covered by runs (start, end in the document, end in the template) in the template's order."""
    best: list[tuple[int, int]] = []  # (end in the template, words covered up to there), both rising
    for start, end, place in sorted(runs, key=lambda r: r[1]):
        first = place - (end - start)
        at = bisect_right(best, first, key=lambda b: b[0])
        covered = end - start + (best[at - 1][1] if at else 0)
        at = bisect_right(best, place, key=lambda b: b[0])
        if not at or best[at - 1][1] < covered:
            while at < len(best) and best[at][1] <= covered:
                best.pop(at)
            best.insert(at, (place, covered))
    return best[-1][1] if best else 0


def close_runs(runs: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """`runs` in the order of the document, parted where more than WIDEST_GAP words lie between them."""
    group: list[tuple[int, int, int]] = []
    last = 0
    for run in sorted(runs):
        if group and run[0] > last + WIDEST_GAP:
            yield group
            group = []
        last = max(last, run[1]) if group else run[1]
        group.append(run)
    yield group


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        self.templates = [(words_of(t.encode()), label, True) for t, label in phrases.items()]
        self.templates += [(words_of(t.encode()), label, False) for label, texts in notices.items() for t in texts]
        self.automaton = Automaton()
        for k, (words, _, _) in enumerate(self.templates):
            self.automaton.add(k, words)
        self.automaton.finish()
        #: By state: the phrases that its runs end with, as (words, template).
        self.phrases: list[set[tuple[int, int]]] = [set() for _ in self.automaton.link]
        for k, (words, _, whole) in enumerate(self.templates):
            if whole:
                *_, (_, _, state) = self.automaton.matches(words)
                self.phrases[state].add((len(words), k))
        for state in sorted(range(1, len(self.phrases)), key=lambda s: self.automaton.length[s]):
            self.phrases[state] |= self.phrases[self.automaton.link[state]]

    def scan(self, text: bytes | None) -> dict:
        words = words_of(text)
        places, runs, labels, score = [], defaultdict(list), set(), 0.0
        previous = (0, 0, 0)
        for at, size, state in [*self.automaton.matches(words), (len(words) + 2, 0, 0)]:
            for length, k in self.phrases[state]:
                if size >= length:
                    places.append(at - length)
                    labels.add(self.templates[k][1])
            end, long, before = previous
            if long >= LONG_MATCH and (at != end + 1 or size <= long):  # the run could not grow
                for k, place in self.automaton.ends[before]:
                    if not self.templates[k][2] and place >= long:
                        runs[k].append((end - long, end, place))
            previous = at, size, state
        phrase_labels = sorted(labels)
        spans = []
        for k, found in runs.items():
            length = len(self.templates[k][0])
            for group in close_runs(found):
                covered = min(chain(group), length)
                score = max(score, covered / length)
                if covered >= COVERED * length:
                    # Related notices differ in few words: the words a span lacks count as much as those it has.
                    spans.append((length - 2 * covered, group[0][0], max(end for _, end, _ in group), self.templates[k][1]))
        taken: list[tuple[int, int]] = []
        for _, start, end, label in sorted(spans):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                labels.add(label)
        return {
            "words": len(words),
            "places": places,
            "phrase_labels": phrase_labels,
            "labels": sorted(labels),
            "score": 1.0 if places else score,
        }


def scan_licenses(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> Column:
    """Struct of `words`, `places` (first words of phrases), `phrase_labels`, `labels` and `score` for each text.

    `labels` also has the notices of which a text covers at least COVERED; each stretch
    of text counts for the one notice that fits best. `score`
    is 1 with a phrase, else the largest covered share of a notice. Null and empty
    texts have no words and no labels.
    """

    @F.pandas_udf("words long, places array<long>, phrase_labels array<string>, labels array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        scanner = Scanner(phrases, notices)
        found = [scanner.scan(t) for t in texts]
        return pd.DataFrame(found, columns=["words", "places", "phrase_labels", "labels", "score"])

    return scan(text.cast("binary"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence phrases and notices in it."""
    found = read_table(spark, folder, "documents").select("doc_id", scan_licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"),
        F.array_max("found.places").alias("last_word"),
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )
