"""Suffix sorting by Lyndon-prefix groups.

Suffixes start in groups by their first symbol. Groups are processed in
descending order: each of their suffixes points to its previous smaller suffix,
and the suffixes pointed at move to a new group just above their old one, so
groups come to hold the suffixes with one Lyndon prefix. An ascending pass then
fills every group in order along the same pointers; no names are given to
substrings and nothing is sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """For every suffix the start of its group in sorted order, and its
    previous smaller suffix (-1 if there is none)."""
    n = len(symbols)
    members: list[list[int]] = []
    group_of = [0] * n
    lower: list[int] = []  # next lower group
    upper: list[int] = []  # next higher group
    of_symbol: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        of_symbol.setdefault(symbol, []).append(place)
    for symbol in sorted(of_symbol):
        number = len(members)
        for place in of_symbol[symbol]:
            group_of[place] = number
        members.append(of_symbol[symbol])
        lower.append(number - 1)
        upper.append(number + 1)
    upper[-1] = -1

    previous = [-1] * n
    done = bytearray(n + 1)  # one more, so that place -1 is never done
    final: list[list[int]] = []
    group = len(members) - 1
    while group >= 0:
        suffixes = members[group] = [k for k in members[group] if group_of[k] == group]
        if suffixes:
            final.append(suffixes)
            for k in suffixes:
                done[k] = 1
            suffixes.sort()
            pointed: dict[int, int] = {}
            for k in suffixes:
                j = k - 1
                while done[j]:
                    j = previous[j]
                previous[k] = j
                if j >= 0:
                    pointed[j] = pointed.get(j, 0) + 1
            # Suffixes that more pointers reach are larger, so they move first and end up higher.
            times = 0
            moved: dict[int, int] = {}
            order = sorted(pointed, key=pointed.__getitem__, reverse=True) if len(pointed) > 1 else pointed
            for j in order:
                if pointed[j] != times:
                    times = pointed[j]
                    moved = {}
                old = group_of[j]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    above = upper[old]
                    lower.append(old)
                    upper.append(above)
                    upper[old] = new
                    lower[above] = new
                members[new].append(j)
                group_of[j] = new
        group = lower[group]

    start = [0] * n
    end = n
    for suffixes in final:
        end -= len(suffixes)
        for k in suffixes:
            start[k] = end
    return start, previous


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """Places of all suffixes in lexicographic order; a suffix that another one
    starts with comes before it."""
    n = len(symbols)
    if n == 0:
        return []
    start, previous = lyndon_groups(symbols)
    taken = [0] * n  # suffixes placed in the group that starts here
    placed = bytearray(n)
    order = [-1] * n

    def place_before(end: int) -> None:
        """Place the suffixes whose Lyndon prefix ends just before ``end``."""
        k = end - 1
        while k >= 0 and not placed[k]:
            first = start[k]
            order[first + taken[first]] = k
            taken[first] += 1
            placed[k] = 1
            k = previous[k]

    place_before(n)
    for place in range(n):
        place_before(order[place])
    return order
