"""Licence notices and texts found by the Dice coefficient over word bigrams.

Windows over the words of a whole text are compared with licence notices and with
full licence texts, so line breaks and surrounding text don't matter. The
coefficient 2|A and B| / (|A| + |B|) cannot reach the threshold when the sizes
differ too much, so only windows of a fitting size are compared, and only where
enough bigrams of a template stand close together. Of matches that overlap, the
one that shares the most bigrams counts.

Defined cases: null and empty texts have no licence; equal scores go to the
first template by name; repeated rows are treated alike; a template of a single
word has no bigram and is never found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common notices by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the 3-clause BSD license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LicenseRef-Proprietary": ["All rights reserved."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
}
MIN_DICE = 0.8
# Window sizes tried for a long template differ by this part of its size.
_SIZE_STEPS = 12

_words = re.compile(r"[^\W_]+").findall


def known_templates() -> dict[str, list[str]]:
    """Notices and full texts by licence identifier."""
    templates = {name: list(notices) for name, notices in NOTICES.items()}
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return templates


def bigrams(text: str) -> Counter:
    words = _words(text.lower())
    return Counter(zip(words, words[1:]))


def _apart(matches: Iterable[tuple], n: int) -> Iterator[tuple]:
    """Matches (..., first, last place below ``n``) that overlap none before them."""
    taken = bytearray(n)
    for match in matches:
        first, last = match[-2:]
        if 1 not in taken[first : last + 1]:
            taken[first : last + 1] = b"\1" * (last + 1 - first)
            yield match


def best_windows(places: list[int], grams: list[int], quota: list[int], size: int, min_dice: float) -> list[tuple[float, int, int, int]]:
    """Windows that match a template of ``size`` bigrams, best first: dice, shared
    bigrams, first and last place. ``places`` and ``grams`` are where a text has
    bigrams of the template and which, ``quota`` how often the template has each."""
    stretch = (2 - min_dice) / min_dice
    most = math.floor(size * stretch)
    found = set()
    for width in {*range(math.ceil(size / stretch), most, max(1, size // _SIZE_STEPS)), most}:
        count: Counter[int] = Counter()
        shared = end = 0
        for first, gram in zip(places, grams):
            while end < len(places) and places[end] < first + width:
                count[grams[end]] += 1
                shared += count[grams[end]] <= quota[grams[end]]
                end += 1
            last = places[end - 1]
            dice = 2 * shared / (size + last - first + 1)
            if dice >= min_dice:
                found.add((dice, shared, first, last))
            shared -= count[gram] <= quota[gram]
            count[gram] -= 1
    return list(_apart(sorted(found, key=lambda m: (-m[0], -m[1], m[2])), places[-1] + 1))


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, list[str]] | None = None,
    min_dice: float = MIN_DICE,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its id, ``license`` (best match or null), ``dice``
    and ``licenses`` (the best match of every place that has one, by name).
    ``notices`` are templates by name, those of ``known_templates`` by default."""
    notices = known_templates() if notices is None else notices
    templates = [(name, b) for name in sorted(notices) for b in map(bigrams, notices[name]) if b]
    number = {w: k for k, w in enumerate(sorted({w for _, b in templates for gram in b for w in gram}))}
    codes = {gram: number[gram[0]] * len(number) + number[gram[1]] for _, b in templates for gram in b}
    known = np.array(sorted(codes.values()), np.int64)
    quotas = np.zeros((len(templates), len(known)), np.int32)
    for row, (_, b) in zip(quotas, templates):
        row[np.searchsorted(known, [codes[gram] for gram in b])] = list(b.values())
    holds = quotas > 0
    names = [name for name, _ in templates]
    sizes = quotas.sum(axis=1)
    least = sizes * min_dice / (2 - min_dice) - 1e-9

    def scan(content: str | None) -> dict[str, float]:
        numbers = np.array([number.get(w, -1) for w in _words((content or "").lower())], np.int64)
        places = np.flatnonzero((numbers[1:] >= 0) & (numbers[:-1] >= 0))
        if not len(places) or not len(known):
            return {}
        code = numbers[places] * len(number) + numbers[places + 1]
        grams = np.minimum(np.searchsorted(known, code), len(known) - 1)
        places, grams = places[known[grams] == code], grams[known[grams] == code]
        held = holds[:, grams]
        matches = []
        for k in np.flatnonzero(held.sum(axis=1) >= least).tolist():
            own = held[k]
            at = places[own]
            # A window matches if its shared bigrams, less min_dice / 2 for each of its
            # bigrams, reach min_dice / 2 for each of the template's.
            nth = np.arange(len(at))
            before = np.minimum.accumulate(nth - min_dice / 2 * at)
            if (nth + 1 - min_dice / 2 * (at + 1) - before).max() >= min_dice / 2 * sizes[k] - 1e-6:
                windows = best_windows(at.tolist(), grams[own].tolist(), quotas[k].tolist(), int(sizes[k]), min_dice)
                matches += [(-shared, -dice, names[k], first, last) for dice, shared, first, last in windows]
        found: dict[str, float] = {}
        for _, dice, name, *_ in _apart(sorted(matches), len(numbers)):
            found[name] = max(-dice, found.get(name, 0.0))
        return found

    @F.pandas_udf("license string, dice double, licenses array<string>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for found in map(scan, texts):
                best = min(found, key=lambda name: (-found[name], name), default=None)
                rows.append((best, found.get(best), sorted(found)))
            yield pd.DataFrame(rows, columns=["license", "dice", "licenses"])

    return docs.select(F.col(id), matches(F.col(text)).alias("m")).select(id, "m.*")
