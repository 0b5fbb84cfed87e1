"""Licence notices in texts, found with a generalised suffix automaton.

The automaton holds the words of all licence templates. Streaming a text
through it gives, at every word, the longest run ending there that occurs in
some template (its matching statistic). Maximal runs of at least
``MIN_RUN`` words are chained, in template order, into covered spans; a
template covered well enough names its licence. Short phrases that name a
licence outright are templates too: a phrase stands wherever the matching
statistic reaches back over it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import LETTERED, text_bytes, word_hashes

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices as their licences word them; a label may have several.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
            "this work"),
    ("cc0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
]

#: Full texts beside this module, by file name, and where the conditions start in those often quoted from there on.
FULL_TEXTS = {"apache": "apache", "bsd": "bsd", "cc0": "cc0", "gpl-2": "gpl", "gpl-3": "gpl", "isc": "isc", "lgpl-2": "lgpl",
              "lgpl-3": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense"}
_CONDITIONS = {"bsd": "Redistributions of source code", "mit": "The above copyright notice"}

#: Shortest run of template words worth chaining, and the share of a template that names its licence.
MIN_RUN, MIN_COVER = 4, 0.7


@cache
def standard_notices() -> list[tuple[str, str]]:
    """``NOTICES``, the full licence texts, and the conditions with the disclaimer of the short ones."""
    notices = list(NOTICES)
    for name, label in FULL_TEXTS.items():
        text = files("tillroll.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")
        notices.append((label, text))
        if name in _CONDITIONS:
            notices.append((label, text[text.index(_CONDITIONS[name]):]))
    return notices


@dataclass
class _State:
    length: int = 0
    link: int = -1
    step: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)


class Automaton:
    """Suffix automaton over several word sequences; reports runs and the phrases they end with."""

    def __init__(self, sequences: list[list[int]], n_phrases: int):
        self.states = [_State()]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self._mark(last, number, at + 1)
        self.phrases: dict[int, list[tuple[int, int]]] = defaultdict(list)
        homes = {number: self._home(sequences[number]) for number in range(n_phrases)}
        for state in range(1, len(self.states)):
            suffixes = set(self._suffixes(state))
            self.phrases[state] = [(n, len(sequences[n])) for n, home in homes.items() if home in suffixes]

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].step:
            known = states[last].step[word]
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last >= 0 and word not in states[last].step:
            states[last].step[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            known = states[last].step[word]
            fits = states[known].length == states[last].length + 1
            states[new].link = known if fits else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter strings of a state one of their own."""
        states, copy = self.states, len(self.states)
        old = states[known]
        states.append(_State(states[last].length + 1, old.link, dict(old.step), dict(old.ends)))
        old.link = copy
        while last >= 0 and states[last].step.get(word) == known:
            states[last].step[word] = copy
            last = states[last].link
        return copy

    def _mark(self, state: int, number: int, end: int) -> None:
        """Note where a template first holds each suffix that ends here."""
        for at in self._suffixes(state):
            self.states[at].ends.setdefault(number, end)

    def _suffixes(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self.states[state].link

    def _home(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.states[state].step[word]
        return state

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and matching statistic after each word."""
        states, state, length = self.states, 0, 0
        for word in words:
            while state and word not in states[state].step:
                state = states[state].link
                length = states[state].length
            if word in states[state].step:
                state = states[state].step[word]
                length += 1
            yield state, length


class Scanner:
    """Finds phrases and licence notices in the word hashes of a text."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        texts = [*phrases, *[text for _, text in notices]]
        self.labels = [*phrases.values(), *[label for label, _ in notices]]
        self.n_phrases = len(phrases)
        hashed = [word_hashes(np.frombuffer(text.encode(), np.uint8), LETTERED) for text in texts]
        self.vocabulary = np.unique(np.concatenate(hashed))
        sequences = [np.searchsorted(self.vocabulary, words).tolist() for words in hashed]
        self.lengths = list(map(len, sequences))
        self.automaton = Automaton(sequences, self.n_phrases)
        self.follows = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        for words in sequences:
            self.follows[words[:-1], words[1:]] = True

    def runs(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Stretches in which every two neighbours are neighbours in a template: no longer match lies outside."""
        places = np.searchsorted(self.vocabulary, words)
        places[places == len(self.vocabulary)] = 0
        codes = np.where(self.vocabulary[places] == words, places, len(self.vocabulary))
        joined = np.r_[False, self.follows[codes[:-1], codes[1:]], False]
        edges = np.flatnonzero(joined[1:] != joined[:-1])
        for start, end in zip(edges[::2], edges[1::2]):
            yield int(start), codes[start:end + 1].tolist()

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, float]]]:
        """Phrase places (phrase, first word, length) and spans (notice, first and last word, covered share)."""
        places: list[tuple[int, int, int]] = []
        matches: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for start, codes in self.runs(words) if len(words) > 1 else ():
            steps = list(self.automaton.stream(codes))
            for at, (state, length) in enumerate(steps):
                for phrase, size in self.automaton.phrases[state]:
                    if size <= length:
                        places.append((phrase, start + at - size + 1, size))
                if length >= MIN_RUN and (at + 1 == len(steps) or steps[at + 1][1] <= length):
                    for notice, end in self.automaton.states[state].ends.items():
                        if notice >= self.n_phrases:
                            matches[notice].append((start + at + 1, end, length))
        return places, [(notice, *span) for notice, found in matches.items() for span in self._spans(notice, found)]

    def _spans(self, notice: int, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
        """First word, last word and covered share of chains of runs in the notice's order, near each other in the text.

        A run that steps back in the notice starts a new chain only if it is longer
        than what the chain covers: shorter ones are phrases that the notice repeats.
        """
        size, chains = self.lengths[notice], []
        chain, last_end, last_at = 0, 0, 0
        for at, end, length in matches:
            near = at - length - last_at <= size
            if chain and near and end <= last_end and length < chain and chain < MIN_COVER * size:
                continue
            if not chain or not near or end <= last_end:
                chain, last_end = 0, 0
                chains.append((at - length, at - 1, 0.0))
            chain += min(length, end - last_end)
            last_end, last_at = end, at
            chains[-1] = (chains[-1][0], at - 1, chain / size)
        return [c for c in chains if c[2] >= MIN_COVER] or [max(chains, key=lambda c: c[2])]


def scan_documents(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                   notices: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """Licences named or quoted in each document, one row per row of ``docs``.

    Returns doc_id, n_words, places (label, first word and length of every
    phrase), and covered (label, first and last word and covered share of every
    span of a notice; of a notice never covered to ``MIN_COVER``, the best one).
    ``notices`` are the ``standard_notices`` unless given. Words
    are runs of letters, digits and non-ASCII characters, A-Z in lower case. A
    NULL or empty text has no words and empty lists.
    """
    schema = ("doc_id long, n_words long, places array<struct<label string, first long, words int>>, "
              "covered array<struct<label string, first long, last long, share double>>")
    kinds = [pa.int64(), pa.int64(),
             pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int32())])),
             pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))]
    notices = standard_notices() if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in batches:
            sizes, places, covered = [], [], []
            for data in text_bytes(batch["text"]):
                words = word_hashes(data, LETTERED)
                found, spans = scanner.scan(words)
                sizes.append(len(words))
                places.append([{"label": scanner.labels[p], "first": f, "words": n} for p, f, n in found])
                covered.append([{"label": scanner.labels[n], "first": f, "last": e, "share": s} for n, f, e, s in spans])
            columns = [batch["doc_id"], sizes, places, covered]
            yield pa.RecordBatch.from_arrays(
                [column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
                 for column, kind in zip(columns, kinds)], names=["doc_id", "n_words", "places", "covered"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(scan, schema)


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document: counts and places of licence phrases, and all licences found.

    ``base_labels`` come from phrases alone, ``labels`` add licences whose
    notice is covered to at least ``MIN_COVER``, unless that span is a part of a
    longer one of another licence (many share their disclaimer). ``score`` is 1 where a phrase
    stands, else the best covered share (0 without any).
    """
    found = scan_documents(docs)
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    spans = F.filter("covered", lambda c: c["share"] >= MIN_COVER)
    noticed = F.transform(F.filter(spans, lambda c: ~F.exists(spans, lambda o: (
        (o["label"] != c["label"]) & (o["first"] <= c["first"]) & (o["last"] >= c["last"])
        & (o["last"] - o["first"] > c["last"] - c["first"])))), lambda c: c["label"])
    firsts = F.transform("places", lambda p: p["first"])
    share = F.coalesce(F.array_max(F.transform("covered", lambda c: c["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, noticed)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least(share, F.lit(1.0))).alias("score"),
    )
