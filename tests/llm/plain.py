"""Plain versions of the text operators, one document at a time, to compare with.

All texts, names and numbers in these tests are made up for them.
"""

from __future__ import annotations

import re
from collections import Counter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Odd texts that every operator must take.
ODD = [None, "", " \n\t ", "one", "A b c é 😀 <|end|>", "x" * 70_000, "a b " * 4_000, "\n".join(["same line here"] * 30)]


def rows(texts: list) -> list[tuple]:
    """Rows of a table like ``documents`` with a column that clashes with results."""
    return [(i, t, "en" if i % 2 else None, f"src{i % 3}" if i % 5 else None, "other") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> set[tuple]:
    w = words((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def quality(text: str | None) -> tuple:
    text = text or ""
    w = words(text)
    seen, again, hit = set(), 0, set()
    runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    for i in range(len(w) - 4):
        if runs[tuple(w[i:i + 5])] > 1:
            hit |= set(range(i, i + 5))
    for line in text.split("\n"):
        if words(line):
            again += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(hit)


def repeated_bytes(texts: dict[int, str | None], length: int = 200) -> dict[int, list[tuple[int, int]]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        spans: list[tuple[int, int]] = []
        for k in range(len(b) - length + 1):
            if times[b[k:k + length]] > 1:
                if spans and spans[-1][1] >= k:
                    spans[-1] = (spans[-1][0], k + length)
                else:
                    spans.append((k, k + length))
        out[i] = spans
    return out


def spans(text: str | None, kinds: list[tuple[str, str, object]]) -> list[str]:
    found = [(m.start(), rank, name, m.end()) for rank, (name, pattern, keep) in enumerate(kinds) for m in re.finditer(pattern, text or "") if keep(m)]
    return [f"{name}:{a}:{b}" for a, _, name, b in sorted(found)]


def luhn(value: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return 12 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0
