"""How many guesses a password takes somebody who knows words, dates, repeats and keyboards.

A password is cut into spans so that their costs add up to the least.  Costs are
decimal logarithms of numbers of guesses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

#: One character that nothing explains.
CHARACTER = 1.0
#: That a span of up to ``LONGEST_UNIT`` characters goes on repeating, whole or cut short at the end.
REPEAT = 1.0
LONGEST_UNIT = 8
#: A walk over neighbouring keys: where it starts, and each change of direction.
WALK, TURN = math.log10(47), math.log10(6)
#: A year, or a day of one, written in one of several ways.
YEAR, DAY = math.log10(200), math.log10(200 * 365 * 6)
#: Whether a word is capitalised, or any letter of it if only some are.
CAPITAL = math.log10(2)
SHORTEST_WORD, LONGEST_WORD = 3, 20

_YEAR, _MONTH, _DAY, _GAP = "(?:19|20)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])", "[-/._]?"
DATES = {
    4: (re.compile(_YEAR), YEAR),
    **dict.fromkeys((8, 10), (re.compile(f"{_YEAR}{_GAP}{_MONTH}{_GAP}{_DAY}|{_DAY}{_GAP}{_MONTH}{_GAP}{_YEAR}|{_MONTH}{_GAP}{_DAY}{_GAP}{_YEAR}"), DAY)),
}

#: The rows of a US keyboard, each key below the two that it touches in the row above.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")


def _steps() -> dict[str, tuple[int, int]]:
    """The direction from each key to each of its neighbours, by the two characters."""
    keys = {(row, x): key for row, line in enumerate(KEYBOARD) for x, key in enumerate(line) if key != " "}
    moves = ((0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1))
    return {key + keys[row + down, x + right]: (down, right) for (row, x), key in keys.items() for down, right in moves if (row + down, x + right) in keys}


STEPS = _steps()


def lowered(text: str) -> str:
    """The text in lower case, character by character."""
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def word_candidates(password: str) -> Iterator[str]:
    """Every string of letters in the password that may be a word, in lower case."""
    low = lowered(password)
    for run in re.finditer(r"[^\W\d_]+", low):
        for start in range(run.start(), run.end() - SHORTEST_WORD + 1):
            for end in range(start + SHORTEST_WORD, min(start + LONGEST_WORD, run.end()) + 1):
                yield low[start:end]


def word_cost(written: str, cost: float) -> float:
    """The cost of a word of the given cost in lower case, as it is written."""
    if written == lowered(written):
        return cost
    plain = written[1:] == lowered(written[1:]) or written == written.upper()
    return cost + CAPITAL * (1 if plain else len(written))


def guess_cost(password: str, words: Mapping[str, float]) -> float:
    """The least cost of a password.

    ``words`` has the cost of each known word in lower case.  The work grows
    with the length alone: for each place, the cheapest way to end there is
    found from those of earlier places, and walks and repeats are carried on
    from one place to the next.
    """
    low = lowered(password)
    best = [0.0]
    walk, direction = math.inf, None
    repeats = [math.inf] * (LONGEST_UNIT + 1)
    for end in range(1, len(low) + 1):
        found = best[end - 1] + CHARACTER

        step = STEPS.get(low[end - 2 : end]) if end > 1 else None
        walk = min(walk + (TURN if step != direction else 0), best[end - 2] + WALK) if step else math.inf
        direction = step

        for unit in range(1, min(LONGEST_UNIT, end - 1) + 1):
            same = password[end - 1] == password[end - 1 - unit]
            repeats[unit] = min(repeats[unit], best[end - 1 - unit] + unit * CHARACTER + REPEAT) if same else math.inf

        for length, (pattern, cost) in DATES.items():
            if length <= end and pattern.fullmatch(password, end - length, end):
                found = min(found, best[end - length] + cost)

        start = end - 1
        while words and start >= 0 and end - start <= LONGEST_WORD and low[start].isalpha():
            if (cost := words.get(low[start:end])) is not None:
                found = min(found, best[start] + word_cost(password[start:end], cost))
            start -= 1
        best.append(min(found, walk, *repeats))
    return best[-1]
