"""Find licence texts in documents by the Dice coefficient of word bigrams.

Documents and templates are normalised to lower-case letters and digits, so line
breaks and comment marks make no difference.  A licence may stand anywhere: each
template is compared with every window of words of about its own size.  Only
templates that share enough bigrams with the whole text are looked for, and only
windows whose first and last words agree with the template, as no other window
is the best one.  A window must also hold all numbers of the template and
the proper names in it, since another version or name is another licence.

Where windows overlap, the text counts for the template that explains most of
it: what they share counts in full, what only one of them holds a quarter.

Odd input: a null or empty text has no licence.  Templates that tie are taken in
the order in which they are given.  Equal texts get equal answers, repeated rows
stay, an empty table gives an empty result, and only the named columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.llm.license_texts import PROPER_NAMES, TEMPLATES

WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def bigrams(passage: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words; the first and the last word also pair with an empty one."""
    words = ["", *words_of(passage), ""]
    return frozenset(zip(words, words[1:])) if len(words) > 2 else frozenset()


class Template(NamedTuple):
    license: str
    bigrams: frozenset[tuple[str, str]]
    first: str
    last: str
    #: Numbers and proper names, which a window must hold.
    needed: frozenset[str]
    #: Most words of a window.
    longest: int


class Match(NamedTuple):
    weight: int
    dice: float
    start: int
    end: int


@dataclass
class LicenseScanner:
    """Looks for ``templates`` (licence, text) at a smallest Dice coefficient."""

    templates: tuple[tuple[str, str], ...] = TEMPLATES
    threshold: float = 0.8
    _templates: list[Template] = field(default_factory=list, repr=False)
    _users: dict[tuple[str, str], list[int]] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # dice = 2 * shared / (a + b) can reach t only if t / (2 - t) <= a / b <= (2 - t) / t
        self._spread = (2 - self.threshold) / self.threshold
        for name, text in self.templates:
            if words := words_of(text):
                own = bigrams(text)
                for pair in own:
                    self._users.setdefault(pair, []).append(len(self._templates))
                needed = frozenset(w for w in words if any(map(str.isdigit, w)) or w in PROPER_NAMES)
                self._templates.append(Template(name, own, words[0], words[-1], needed, int((len(words) + 1) * self._spread) - 1))

    def scan(self, text: str | None) -> dict[str, float]:
        """The best coefficient of every licence found."""
        words = words_of(text or "")
        places: dict[tuple[str, str], list[int]] = {}
        users = self._users
        for at in [at for at, pair in enumerate(zip(words, words[1:])) if pair in users]:
            places.setdefault((words[at], words[at + 1]), []).append(at)
        shared = Counter(t for pair in places for t in users[pair])
        # the first and the last word of a window can add two to what the text shares
        likely = sorted(t for t, n in shared.items() if n + 2 >= len(self._templates[t].bigrams) / self._spread)
        have = set(words if likely else ())
        likely = [t for t in likely if self._templates[t].needed <= have]
        edges = {w: [] for t in likely for w in (self._templates[t].first, self._templates[t].last)}
        for at, word in enumerate(words if edges else ()):
            if word in edges:
                edges[word].append(at)
        matches = [(match, t) for t in likely for match in self._matches(words, self._templates[t], places, edges)]
        found: dict[str, float] = {}
        taken: list[tuple[int, int]] = []  # apart and in order
        for match, t in sorted(matches, key=lambda m: (-m[0].weight, -m[0].dice, m[1], m[0].start)):
            at = bisect_left(taken, (match.start, match.end))
            if (at == 0 or taken[at - 1][1] <= match.start) and (at == len(taken) or match.end <= taken[at][0]):
                taken.insert(at, (match.start, match.end))
                name = self._templates[t].license
                found[name] = max(found.get(name, 0.0), match.dice)
        return found

    def _matches(self, words: list[str], template: Template, places: dict, edges: dict[str, list[int]]) -> list[Match]:
        """The best windows of ``words`` for one template, none overlapping the one before it."""
        own, found = template.bigrams, []
        pairs = sorted(at for pair in own if pair in places for at in places[pair])
        ends = {at + 2 for at in pairs} | {at + 1 for at in edges[template.last]}
        for start in sorted({*pairs, *edges[template.first]}):
            stop = min(start + template.longest, len(words))
            most = min(bisect_left(pairs, stop - 1) - bisect_left(pairs, start) + 2, len(own))
            last = found[-1] if found and start < found[-1].end else None
            if 2 * most / (most + len(own)) < max(self.threshold, last.dice if last else 0):
                continue
            best, seen, shared = last, {("", words[start])}, int(words[start] == template.first)
            for end in range(start + 1, stop + 1):
                if end > start + 1 and (pair := (words[end - 2], words[end - 1])) not in seen:
                    seen.add(pair)
                    shared += pair in own
                if end in ends:
                    both = shared + (words[end - 1] == template.last)
                    sizes = len(seen) + 1 + len(own)
                    match = Match(6 * both - sizes, 2 * both / sizes, start, end)
                    if match.dice >= self.threshold and (best is None or match.dice > best.dice) and template.needed.issubset(words[start:end]):
                        best = match
            if best is not last:
                found[len(found) - (last is not None):] = [best]
        return found


def licenses_of(text: Column, scanner: LicenseScanner | None = None) -> Column:
    """An array of ``license`` and ``dice`` for a text column, by licence name."""
    in_small_batches()
    scanner = scanner or LicenseScanner()

    @F.pandas_udf("array<struct<license:string,dice:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"license": k, "dice": v} for k, v in sorted(scanner.scan(one).items())] for one in texts], dtype=object)

    return scan.asNondeterministic()(text)
