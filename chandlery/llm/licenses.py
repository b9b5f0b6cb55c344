"""Licence scans: templates with markup, compiled into automata over words.

A template is the wording of a licence notice. ``[...]`` encloses words that may be absent, and
``{n}`` stands for one to ``n`` words of any kind, such as a version or a name. Everything else is
mandatory and must stand in the text exactly, word for word, in any case and with any punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.decontaminate import normalise
from chandlery.sources import read_table

# Short phrases that mark a text as licensed.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Parts that the notices of the MIT family share.
GRANT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use
copy modify merge publish distribute {2} and or sell copies of the software and to permit persons to whom the software is
furnished to do so"""
KEEP_NOTICE = """subject to the following conditions the above copyright notice and this permission notice [including the next
paragraph] shall be included in all copies or substantial portions of the software"""
NO_WARRANTY = """the software is provided as is without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and {2} in no event shall {12} be liable for any claim damages or
other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the
use or other dealings in the software"""

# Notices of common licences, by label; ``|`` stands between the several notices of one licence.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2 0",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [{1}] redistributions of source code must retain the above copyright notice this list of
        conditions and the following disclaimer [{1}] redistributions in binary form must reproduce the above copyright notice
        this list of conditions and the following disclaimer in the documentation and or other materials provided with the
        distribution [[{1}] all advertising materials mentioning features or use of this software must display the following
        {1} this product includes software developed by {20}] [[{1}] neither the name of {12} nor the names of {4} may be used
        to endorse or promote products derived from this software without specific prior written permission] this software is
        provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of
        merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct
        indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute
        goods or services loss of use data or profits or business interruption however caused and on any theory of liability
        whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this
        software even if advised of the possibility of such damage""",
    "cc-by-nc-4.0": """[this work is] licensed under [a] [the] [creative commons] cc by nc 4 0 [international] [license]
        | licensed under [a] [the] creative commons attribution noncommercial 4 0 [international] [license]
        | licensed under [a] [the] creative commons attribution non commercial 4 0 [international] [license]""",
    "cc-by-sa-4.0": """[this work is] licensed under [a] [the] [creative commons] cc by sa 4 0 [international] [license]
        | licensed under [a] [the] creative commons attribution sharealike 4 0 [international] [license]
        | licensed under [a] [the] creative commons attribution share alike 4 0 [international] [license]""",
    "gpl-3.0": """licensed under the [gnu] general public license [as published by the free software foundation] [either] version 3
        | redistribute {3} and or modify {3} under the terms of the gnu general public license as published by the free software
        foundation [either] version 3 [of the license] [or at your option any later version]
        | redistribute {3} and or modify {3} under the terms of the gnu general public license version 3""",
    "json": f"{GRANT} {KEEP_NOTICE} the software shall be used for good not evil {NO_WARRANTY}",
    "mit": "[released] [licensed] [distributed] under the [terms of the] mit license",
    "mit-0": f"{GRANT} {NO_WARRANTY}",
    "mit-text": f"{GRANT} {KEEP_NOTICE} {NO_WARRANTY}",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "named-licence": "licensed by {4} under the {3} license",
}


class Match(NamedTuple):
    label: str
    start: int  # first word
    end: int  # word after the last


class Automaton:
    """A template as an automaton whose states are places between its words.

    ``steps[state]`` maps a word, or None for any word, to the states it leads to. ``anchor`` is the
    longest run of neighbouring mandatory words, which every accepted text must contain.
    """

    def __init__(self, template: str):
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: dict[int, set[int]] = {}
        opened, run, runs = [], [], []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.steps) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips.setdefault(opened.pop(), set()).add(here)
            else:
                words = int(part[1:-1]) if part[0] == "{" else 0
                for k in range(words or 1):
                    self.steps[-1].append((None if words else part.encode(), here + k + 1))
                    self.steps.append([])
                    if k:
                        self.skips.setdefault(here + k, set()).add(here + words)
                if not words and not opened:
                    run.append(part)
                    continue
            runs, run = [*runs, run], []
        if opened:
            raise ValueError(f"a bracket is not closed: {template}")
        self.final = len(self.steps) - 1
        self.anchor = f" {' '.join(max([*runs, run], key=len))} ".encode()
        self.entry = self.closure({0})
        if self.final in self.entry or not self.anchor.strip():
            raise ValueError(f"a template needs mandatory words: {template}")
        self.firsts = {word for state in self.entry for word, _ in self.steps[state]}

    def closure(self, states: set[int]) -> set[int]:
        """``states`` and all that optional regions let one reach without a word."""
        found, waiting = set(), list(states)
        while waiting:
            if (state := waiting.pop()) not in found:
                found.add(state)
                waiting += self.skips.get(state, ())
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted run of words from ``start``, if there is one."""
        states, end = self.entry, None
        for k in range(start, len(words)):
            states = self.closure({to for s in states for word, to in self.steps[s] if word is None or word == words[k]})
            if not states:
                break
            if self.final in states:
                end = k + 1
        return end


def scan(words: list[bytes], automata: list[tuple[str, Automaton]], line: bytes | None = None) -> list[Match]:
    """Every place where a template is accepted, overlapping ones included."""
    line = b" %s " % b" ".join(words) if line is None else line
    found = []
    for label, automaton in automata:
        if automaton.anchor in line:
            found += [Match(label, k, end) for k, word in enumerate(words)
                      if (word in automaton.firsts or None in automaton.firsts)
                      and (end := automaton.match(words, k)) is not None]
    return found


SCANNED = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                     ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def scan_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  text: str = "text") -> DataFrame:
    """Add ``licence`` to every row: what the phrases and templates find in its text.

    Its fields: ``n_words``; ``n_base``, the places of all phrases, with ``first_word`` and ``last_word``,
    the smallest and largest start (words from 0, null if none); the sorted ``base_labels`` of the phrases
    and ``labels`` of phrases and templates; ``score``, 1 if a whole notice is accepted, 0.5 if only a
    phrase is, else 0. Null and empty texts have no words; repeated rows are judged alike; a column named
    ``licence`` is replaced.
    """
    held = documents.select(*[c for c in documents.columns if c != "licence"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = [(label, Automaton(phrase)) for phrase, label in phrases.items()]
        long = [(label, Automaton(template)) for label, several in templates.items() for template in several.split("|")]
        for batch in batches:
            rows = []
            for value in batch.column(text):
                words = normalise((value.as_py() or "").encode())
                line = b" %s " % b" ".join(words)
                base, notices = scan(words, short, line), scan(words, long, line)
                starts = [m.start for m in base]
                rows.append({
                    "n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None),
                    "last_word": max(starts, default=None), "base_labels": sorted({m.label for m in base}),
                    "labels": sorted({m.label for m in base + notices}), "score": 1.0 if notices else 0.5 * bool(base)})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, SCANNED)], [*batch.schema.names, "licence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(search, f"{schema}, licence struct<n_words: long, n_base: long, first_word: long, last_word: long, "
                           "base_labels: array<string>, labels: array<string>, score: double>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licence.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
