"""Finding personal data: fixed patterns, and a linear-chain conditional random field for other spellings.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual forms. The random field reads all words by their shape
(``(988) 555-0132`` is ``(999) 999-9999``) and labels each of them, so it also
finds forms that no pattern lists, such as phone numbers without a country
code. It is trained on a small table of labelled phrases and decoded for many
passages at once with the Viterbi algorithm.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.sources.readers import table_path

KINDS = ("email", "ip", "card", "phone")
#: About so many words are scored together.
SCORED_WORDS = 200_000

#: Phrases with the personal data in braces. All of it is invented.
PHRASES = """
ring me at {phone:(988) 555-0132} after six
our desk is open , call {phone:(212) 555-0187} today
phone {phone:555-0142} and ask for the ward
fax to {phone:1-800-555-0199} before noon
mobile {phone:0171 555 0123} or leave a note
call {phone:020 7946 0958} for the results
tel. {phone:(305) 555-0110}
she wrote {phone:415-555-0176} on the form
dial {phone:(646) 555-0155} , then press two
reach us on {phone:202.555.0143} all week
the number is {phone:+1 (617) 555-0129} for now
und dann {phone:+49 30 5550 1234} wieder
le numéro {phone:(514) 555-0166} est nouveau
llame al {phone:(787) 555-0134} por favor
write to {email:anna.reed7@example.org} soon
mail {email:jo.81@example.com} and wait
contact {email:k_lind[at]example.net} for access
send it to {email:front.desk(at)example.org} today
user {email:pia@localhost} logged in
from {email:sam+news@mail.example.com} yesterday
host {ip:203.0.113.24} answered late
the server {ip:198.51.100.7} was down
blocked {ip:192.0.2.146} after ten tries
ping {ip:203-0-113-99} from here
login from {ip:2001:db8::8a2e:370:7334} at night
card {card:4111 1111 1111 1111} was charged
pay with {card:4111.1111.1111.1111} please
visa {card:5500-0000-0000-0004} expires soon
number {card:4012888888881881} on file
account {card:4111/1111/1111/1111} is closed
we met on 12.05.2021 in the hall
the price rose from 1,299.00 to 1,450.50
in 1998 there were 24 beds and 310 visits
room 12 , floor 3 , building 7
version 2.10.4 fixes the fault
order 20231105-778 has shipped
see pages 112-118 and 240
password=9f86d081884c7d65 was leaked
token "3c59dc048e8850243be8079a5c74d079" expired
it took 3.5 hours at 98.6 degrees
chapter 4.2.1 lists 15 cases
born 1974-03-09 , weight 71.5 kg
id 8831204477120095 is only a record number
ref 404189497460 in the ledger
open 9:00-17:30 on 24/12
score 3-2 after 90 minutes
article 1234567 has 88 pages
a ratio of 1:250 or 0.004
invoice 2021/4471 over 300 euro
zip 90210-1234 , box 77
km 100 to 250 , route 66
the 3rd of 12 parts costs $45.99
@ noon we left , 5 @ 20 each
thanks @everyone for 100 likes
"""

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; saying so keeps very long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIM = ".,;:!?\"'<>[]{}"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by kind and then place; offsets in characters, end exclusive."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def word_shape(word: str) -> str:
    """Digits as 9, runs of letters as one a or A, everything else as it is; long runs of digits are cut to six."""
    shape = re.sub("[^\\W\\d_]+", lambda m: "A" if m[0][0].isupper() else "a", word[:200])
    return re.sub("9{6,}", "999999", re.sub("[0-9]", "9", shape))


def shape_features(shape: str) -> list[str]:
    """Feature names of a word by its own shape: the shape itself and what signs it holds."""
    return ["bias", f"shape {shape}", f"digits {min(shape.count('9'), 8)}", *(f"holds {c}" for c in "@.-+(:/=$" if c in shape)]


def word_features(words: list[str]) -> list[list[str]]:
    """Feature names of each word: those of its own shape, and the shapes of its neighbours."""
    shapes = ["<", *map(word_shape, words), ">"]
    return [[*shape_features(s), f"before {b}", f"after {a}"] for b, s, a in zip(shapes, shapes[1:], shapes[2:])]


@dataclass(frozen=True)
class Tagger:
    """A linear-chain conditional random field: label weights per feature and per step between labels."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, names: list[list[str]]) -> np.ndarray:
        """The label scores of each list of features."""
        return np.array([self.weights[[self.features[n] for n in ns if n in self.features]].sum(axis=0) for ns in names])

    def margins(self) -> tuple[np.ndarray, np.ndarray]:
        """By how much "none" must beat each other label at a word to win there whatever the labels around it are, and
        by how much it must do so at all words of a stretch to win on the whole stretch."""
        into, out = (self.steps - self.steps[:, :1]).max(axis=0), (self.steps - self.steps[:1]).max(axis=1)
        gain = self.steps - self.steps[0, 0]
        begin = np.maximum(gain[0], 0)
        return (np.maximum(into, 0) + np.maximum(out, 0))[1:], (begin + np.maximum((gain - begin).max(axis=1), 0))[1:]

    def decode(self, passages: list[np.ndarray]) -> list[list[int]]:
        """The likeliest labels (0 is none, then ``KINDS`` in order) of passages given as label scores per word, by the Viterbi algorithm."""
        if not passages:
            return []
        lengths = np.array([len(p) for p in passages])
        unary = np.zeros((len(passages), lengths.max(), len(self.steps)))
        for i, scores in enumerate(passages):
            unary[i, : len(scores)] = scores
        best, back = unary[:, 0], []
        for t in range(1, unary.shape[1]):
            paths = best[:, :, None] + self.steps
            here = (t < lengths)[:, None]
            back.append(np.where(here, paths.argmax(axis=1), np.arange(len(self.steps))))
            best = np.where(here, paths.max(axis=1) + unary[:, t], best)
        labels = [best.argmax(axis=1)]
        for pointers in reversed(back):
            labels.append(np.take_along_axis(pointers, labels[-1][:, None], axis=1)[:, 0])
        table = np.array(labels[::-1]).T
        return [row[:n].tolist() for row, n in zip(table, lengths)]


def labelled_phrases(text: str = PHRASES) -> list[tuple[list[str], list[int]]]:
    """Words and labels of phrases that mark personal data as ``{kind:value}``."""
    out = []
    for line in text.strip().splitlines():
        words, labels = [], []
        for m in re.finditer(r"\{(\w+):([^}]*)\}|\S+", line):
            part = m[2].split() if m[1] else [m[0]]
            words += part
            labels += [KINDS.index(m[1]) + 1 if m[1] else 0] * len(part)
        out.append((words, labels))
    return out


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: list[tuple[list[str], list[int]]], turns: int = 150, penalty: float = 0.02) -> Tagger:
    """Fit the random field by gradient ascent on the likelihood of the examples' labels."""
    named = [word_features(words) for words, _ in examples]
    names = {n: i for i, n in enumerate(sorted({n for p in named for word in p for n in word}))}
    size = len(KINDS) + 1
    flat = [([names[n] for n in word], label) for p, (_, labels) in zip(named, examples) for word, label in zip(p, labels)]
    design = np.zeros((len(flat), len(names)))
    for row, (ids, _) in enumerate(flat):
        design[row, ids] = 1
    gold = np.eye(size)[[label for _, label in flat]]
    cuts = np.cumsum([0, *(len(labels) for _, labels in examples)])
    gold_steps = sum((gold[a : b - 1].T @ gold[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:])), np.zeros((size, size)))
    weights, steps = np.zeros((len(names), size)), np.zeros((size, size))
    pace_w, pace_s = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(turns):
        unary = design @ weights
        expected, expected_steps = np.zeros_like(gold), np.zeros((size, size))
        for a, b in zip(cuts[:-1], cuts[1:]):
            forward, backward = [unary[a]], [np.zeros(size)]
            for t in range(a + 1, b):
                forward.append(_logsumexp(forward[-1][:, None] + steps, 0) + unary[t])
            for t in range(b - 1, a, -1):
                backward.append(_logsumexp(steps + (unary[t] + backward[-1]), 1))
            backward.reverse()
            total = _logsumexp(forward[-1], 0)
            expected[a:b] = np.exp(np.array(forward) + np.array(backward) - total)
            for t in range(a + 1, b):
                expected_steps += np.exp(forward[t - a - 1][:, None] + steps + unary[t] + backward[t - a] - total)
        for value, pace, slope in (
            (weights, pace_w, design.T @ (gold - expected) - penalty * weights),
            (steps, pace_s, gold_steps - expected_steps - penalty * steps),
        ):
            pace += slope**2
            value += 0.3 * slope / np.sqrt(pace)
    return Tagger(names, weights, steps)


class _Shapes(dict):
    """The number of each word's shape, given out as words are looked up; 0 and 1 stand for a text's ends."""

    def __init__(self) -> None:
        self.shapes = {"<": 0, ">": 1, "a": 2, "A": 3}

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            return 3 if word[0].isupper() else 2
        self[word] = self.shapes.setdefault(word_shape(word), len(self.shapes))
        return self[word]


def _passages(texts: list[str], tagger: Tagger) -> Iterator[tuple[int, int, np.ndarray]]:
    """``text, first word, label scores`` of all stretches of words that may hold personal data.

    Every word of every text is scored. Where "none" wins whatever the labels around it are, the chain of labels falls
    into parts that do not depend on each other. Parts in which "none" wins on the whole need no decoding; the others
    are given with one word of the first kind at each end.
    """
    known, flow, starts = _Shapes(), [], []
    for i, text in enumerate(texts):
        starts.append((i, len(flow) + 1))
        flow += [0, *map(known.__getitem__, _WORD.findall(text)), 1]
        if len(flow) >= SCORED_WORDS or i == len(texts) - 1:
            yield from _open_parts(np.array(flow), list(known.shapes), starts, tagger)
            known, flow, starts = _Shapes(), [], []


def _open_parts(flow: np.ndarray, shapes: list[str], starts: list[tuple[int, int]], tagger: Tagger) -> Iterator[tuple[int, int, np.ndarray]]:
    own, before, after = (tagger.scores([f(s) for s in shapes]) for f in (shape_features, lambda s: [f"before {s}"], lambda s: [f"after {s}"]))
    scores = own[flow]
    scores[1:] += before[flow[:-1]]
    scores[:-1] += after[flow[1:]]
    lead, (anywhere, together) = scores[:, :1] - scores[:, 1:], tagger.margins()
    places = np.flatnonzero((lead <= anywhere).any(axis=1) & (flow > 1))
    part = np.cumsum(np.diff(places, prepend=places[:1]) > 1)
    wanted = np.unique(part[(lead[places] <= together).any(axis=1)])
    firsts, lasts = (places[np.searchsorted(part, wanted, side) - shift] for side, shift in (("left", 0), ("right", 1)))
    firsts, lasts = firsts - (flow[firsts - 1] > 1), lasts + (flow[lasts + 1] > 1)
    owners = np.searchsorted([start for _, start in starts], firsts, "right") - 1
    for owner, first, last in zip(owners, firsts, lasts):
        text, start = starts[owner]
        yield text, int(first) - start, scores[first : last + 1]


def _plausible(kind: str, found: str) -> bool:
    """Numbers must fit their kind, whatever their spelling."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip":
        parts = re.split("[.-]", found)
        return found.count(":") > 2 or len(parts) == 4 and all(p.isdigit() and int(p[:9]) <= 255 for p in parts)
    return "@" in found or "at" in found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Personal data that the random field finds in each text."""
    spans: list[list[Span]] = [[] for _ in texts]
    passages = sorted(_passages(texts, tagger), key=lambda p: len(p[2]))
    for start in range(0, len(passages), 512):
        part = passages[start : start + 512]
        for (i, first, _), labels in zip(part, tagger.decode([scores for _, _, scores in part])):
            if not any(labels):
                continue
            run = list(islice(_WORD.finditer(texts[i]), first, first + len(labels)))
            at = 0
            while at < len(run):
                end = at + 1
                while end < len(run) and labels[end] == labels[at]:
                    end += 1
                if labels[at]:
                    a, b = run[at].start(), run[end - 1].end()
                    while a < b and texts[i][a] in _TRIM:
                        a += 1
                    while a < b and texts[i][b - 1] in _TRIM:
                        b -= 1
                    kind = KINDS[labels[at] - 1]
                    if _plausible(kind, texts[i][a:b]):
                        spans[i].append((kind, a, b))
                at = end
    return spans


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs`` (``doc_id, text``).

    The counts and the hash cover what the patterns find; ``spans`` also lists what the random field adds where no
    pattern matched, as ``kind:start:end`` in characters. A null text counts as empty. Other columns are ignored.
    """
    model = (tagger.features, tagger.weights, tagger.steps)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tagger(*model)
        for batch in batches:
            for first in range(0, len(batch), 500):
                texts = [t or "" for t in batch.column("text").slice(first, 500).to_pylist()]
                rows = []
                for text, more in zip(texts, tagged_spans(texts, known)):
                    base = pattern_spans(text)
                    counts = [sum(kind == k for kind, _, _ in base) for k in KINDS]
                    new = [s for s in more if all(s[2] <= a or s[1] >= b for _, a, b in base)]
                    rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + new)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, 500), *map(pa.array, zip(*rows))],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInArrow(found, f"doc_id long, {counts}, base_sha256 string, spans string")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(spark.read.parquet(table_path(data_dir, "documents")), train(labelled_phrases()))
