"""Personal data in text: strict patterns, and a conditional random field for what they miss.

The linear-chain field labels runs of words that hold digits or an at sign,
with one word around them, from the shapes of the words alone. It is trained on
a small table of marked sentences and decoded by Viterbi for many runs at once.
It finds, for example, phone numbers without a country code. Words far from any
digit or at sign are never personal data here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

#: Marked sentences to learn from, made up for this purpose: <kind>...</kind> is personal data.
EXAMPLES = """
write to <email>ann.lee@mail.example.org</email> today
mail <email>bob_99@host.example.com</email> or call <phone>(212) 555-0143</phone> now
my address is <email>x.y+news@sub.example.net</email>, thanks
contact: <email>zoë@firma.example.de</email>.
phone <phone>+1 (499) 555-0150</phone> after noon
call <phone>(323) 555-0188</phone> please
call <phone>555-010-0199</phone> please
ring <phone>212-555-0101</phone>, ask for Ann
ring <phone>212.555.0102</phone> and wait
tel <phone>+44 20 7946 0958</phone> london
tel: <phone>020 7946 0991</phone> office
fax <phone>(020) 7946-0012</phone>.
the number <phone>+49 30 901820</phone> is busy
server <ip>192.168.10.24</ip> is down
from <ip>10.0.0.7</ip> to <ip>172.16.254.1</ip>, port 8080
pay with <card>4111 1111 1111 1111</card> now
card <card>4111111111111111</card> expired
card <card>5500-0000-0000-0004</card>, valid until 12/27
amex <card>3400 000000 00009</card> ok
version 2.0 of the text
version 2.0.1 came in 2019
chapter 12 has 340 pages
on 2024-05-17 at 10:30 we met
from 1999 to 2005 it cost $5,000.00
about 12.5 percent of 3,400,000 people
order 12345678 was sent on 03/04/2021
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
id 550e8400-e29b-41d4-a716-446655440000 is unknown
section 4.2.1 and section 10-12
follow @someone and @another1 there
1234567890123 items, or 98765 and 4321 more
rows 100 200 300 400 500 600
a 3x4 grid, 2nd row, b12 and c7
isbn 978-3-16-148410-0 in print
""".strip().splitlines()

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s{1,2}[^\s0-9@]*+[0-9@]\S*+)*+")
_WORD = re.compile(r"\S+")
_MARK = re.compile(r"<(/?)(\w+)>")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(digits: str) -> bool:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with the local part before it, not reaching into the last address."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all strict matches, leftmost first within each kind."""
    spans = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and is_card(_digits(m[0]))]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


@lru_cache(1 << 14)
def word_shape(word: str) -> str:
    """Letters become a, digits 0; runs of letters count as one, of digits as up to five."""
    shape = "".join("0" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word[:80])
    return re.sub(r"([^0])\1+", r"\1", re.sub("0{5,}", "00000", shape))


def _features(words: list[str]) -> list[list[str]]:
    shapes = ["", *map(word_shape, words), ""]
    bare = [s.strip("\"'.,;:!?*%#&$") for s in shapes]
    return [
        ["bias", f"={bare[i]}", f"<{bare[i - 1]}", f">{bare[i + 1]}", f"at{'@' in shapes[i]}{'.' in shapes[i]}", f"n{min(word.count('0'), 9)}" if (word := shapes[i]) else "n"]
        for i in range(1, len(shapes) - 1)
    ]


class ShapeField:
    """A linear-chain field with state 0 for other words and one state per kind."""

    def __init__(self, examples: list[str] = EXAMPLES, steps: int = 300, penalty: float = 0.02):
        sequences, states = zip(*map(self._marked, examples), strict=True)
        self.known = {f: i for i, f in enumerate(sorted({f for s in sequences for w in _features(s) for f in w}))}
        n = len(KINDS) + 1
        self.emit, self.move = np.zeros((len(self.known) + 1, n)), np.zeros((n, n))
        ids, length = self._padded(sequences)
        gold = np.zeros(ids.shape[:2], np.int64)
        for row, own in zip(gold, states, strict=True):
            row[: len(own)] = own
        real = np.arange(ids.shape[1]) < length[:, None]
        moments = [np.zeros_like(x) for x in (self.emit, self.move)]
        for _ in range(steps):
            for parameter, moment, gradient in zip((self.emit, self.move), moments, self._gradients(ids, real, gold), strict=True):
                gradient -= penalty * parameter
                moment += gradient**2
                parameter += 0.5 * gradient / np.sqrt(moment + 1e-8)
            self.emit[-1] = 0

    @staticmethod
    def _marked(example: str) -> tuple[list[str], list[int]]:
        state, words, states = 0, [], []
        for piece in _MARK.sub(r" \g<0> ", example).split():
            if mark := _MARK.fullmatch(piece):
                state = 0 if mark[1] else KINDS.index(mark[2]) + 1
            elif words and not piece.strip(".,"):
                words[-1] += piece
            else:
                words.append(piece)
                states.append(state)
        return words, states

    def _padded(self, sequences) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(s) for s in sequences])
        ids = np.full((len(length), length.max(), 6), len(self.known))
        for row, words in zip(ids, sequences, strict=True):
            row[: len(words)] = [[self.known.get(f, len(self.known)) for f in w] for w in _features(words)]
        return ids, length

    def _gradients(self, ids, real, gold) -> tuple[np.ndarray, np.ndarray]:
        """Observed less expected counts, by the forward and backward sums."""
        scores, n = self.emit[ids].sum(axis=2), self.move.shape[0]
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, ids.shape[1]):
            ahead.append(np.where(real[:, t, None], total(ahead[-1][:, :, None] + self.move, 1) + scores[:, t], ahead[-1]))
        for t in range(ids.shape[1] - 1, 0, -1):
            back.append(np.where(real[:, t, None], total(self.move + (scores[:, t] + back[-1])[:, None, :], 2), back[-1]))
        ahead, back, whole = np.stack(ahead, 1), np.stack(back[::-1], 1), total(ahead[-1], 1)[:, None, None]
        state = (np.eye(n)[gold] - np.exp(ahead + back - whole)) * real[:, :, None]
        emit = np.zeros_like(self.emit)
        np.add.at(emit, ids, np.broadcast_to(state[:, :, None, :], (*ids.shape, n)))
        pair = np.exp(ahead[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None, :] - whole[..., None])
        seen = np.eye(n)[gold][:, :-1, :, None] * np.eye(n)[gold][:, 1:, None, :]
        return emit, ((seen - pair) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, sequences: list[list[str]], rows: int = 512) -> list[np.ndarray]:
        """The best states of each sequence; sequences of similar length go together."""
        order, states = sorted(range(len(sequences)), key=lambda i: len(sequences[i])), [np.zeros(0)] * len(sequences)
        while order:
            longest = len(sequences[order[-1]])
            group = order[-max(1, min(rows, 100_000 // longest)) :]
            del order[-len(group) :]
            ids, length = self._padded([sequences[i] for i in group])
            scores = self.emit[ids].sum(axis=2)
            best, came = scores[:, 0], []
            for t in range(1, longest):
                through = best[:, :, None] + self.move
                ended = (t >= length)[:, None]
                came.append(np.where(ended, np.arange(len(self.move)), through.argmax(axis=1)))
                best = np.where(ended, best, through.max(axis=1) + scores[:, t])
            path = [best.argmax(axis=1)]
            for step in reversed(came):
                path.append(step[np.arange(len(group)), path[-1]])
            for i, n, own in zip(group, length, np.stack(path[::-1], 1), strict=True):
                states[i] = own[:n]
        return states


def _plausible(kind: int, found: str) -> bool:
    digits = _digits(found)
    if kind == 0:
        return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", found) is not None
    return is_card(digits) if kind == 2 else kind == 3 and 7 <= len(digits) <= 15


def field_spans(texts: list[str], field: ShapeField) -> list[list[tuple[int, int, int]]]:
    """``(start, kind number, end)`` of what the field finds in each text."""
    places, sequences = [], []
    for row, text in enumerate(texts):
        for run in _RUN.finditer(text):
            before, after = text[max(0, run.start() - 40) : run.start()].split()[-1:], text[run.end() : run.end() + 40].split()[:1]
            words = [(m.start(), m.end()) for m in _WORD.finditer(text, run.start(), run.end())]
            places.append((row, len(before), words))
            sequences.append([*before, *(text[s:e] for s, e in words), *after])
    spans = [[] for _ in texts]
    for (row, skip, words), states in zip(places, field.decode(sequences), strict=True):
        own = [0, *states[skip : skip + len(words)].tolist(), 0]
        edges = [i for i in range(1, len(own)) if own[i] != own[i - 1]]
        for first, last in zip(edges, edges[1:], strict=False):
            if own[first]:
                start, end = words[first - 1][0], words[last - 2][1]
                found = texts[row][start:end]
                start += len(found) - len(found.lstrip("\"'.,;:!?*%#&$<[{|"))
                found = texts[row][start:end].rstrip("\"'.,;:!?*%#&$>]}|")
                if _plausible(own[first] - 1, found):
                    spans[row].append((start, own[first] - 1, start + len(found)))
    return spans


def find_personal_data(documents: DataFrame, text: str = "text", examples: list[str] = EXAMPLES) -> DataFrame:
    """Replace each text by two lists of spans ``(kind, start, end)`` found in all of it.

    ``pattern_spans`` are the strict matches, ``spans`` these and what the field
    adds where it overlaps none of them. Both are in order of start, then kind as in
    ``KINDS``; positions count characters, the end is exclusive. Null and empty
    texts have none. All rows stay; columns named like the new ones are replaced.
    """
    documents, field = documents.drop("pattern_spans", "spans"), ShapeField(examples)
    rest = [f for f in documents.schema.fields if f.name != text]
    kind = "array<struct<kind:string,start:int,end:int>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"pattern_spans {kind}, spans {kind}"])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                texts = [t or "" for t in batch.column(text).to_pylist()]
                strict = [pattern_spans(t) for t in texts]
                both = [_joined(own, more) for own, more in zip(strict, field_spans(texts, field), strict=True)]
                columns = [pa.array(map(named, x), arrow) for x in (strict, both)]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *columns], names=[*(f.name for f in rest), "pattern_spans", "spans"])

    return documents.mapInArrow(run, schema)


def _joined(strict: list[tuple[int, int, int]], more: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Both lists in order, without those of the second that overlap one of the first."""
    if not more or not strict:
        return sorted(strict + more)
    starts, reach = np.array([s for s, _, _ in strict]), np.maximum.accumulate([e for _, _, e in strict])
    before = np.searchsorted(starts, [e for _, _, e in more])
    return sorted(strict + [m for m, k in zip(more, before, strict=True) if not k or reach[k - 1] <= m[0]])
