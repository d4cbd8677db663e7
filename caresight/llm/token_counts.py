"""Exact token counts at every prefix of a text, for byte-level byte-pair encodings.

The encoding of a prefix ends in one last token, and what comes before it is the
encoding of the shorter prefix in front of that token. Dynamic programming over
the ends of a piece therefore finds the last token and the count at each of
them: of the vocabulary entries that end there, exactly one may follow the last
token of the prefix before it. Counts are kept for every prefix of every
distinct piece, so questions about budgets and truncation need no new encoding.

Two tokens may stand side by side when encoding never merges across their
border. Merges are applied in the order of their rank, so this only depends on
the parts that lie at the border while a merge's turn comes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caresight.llm.substrings import SubstringIndex, by_length
from caresight.llm.words import mix
from caresight.sources.readers import table_path

LIMIT = 1024
VOCABULARY = "byte_bpe_50k.json"
#: White space as the tokenizer sees it (Unicode property White_Space).
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = regex.compile(f"[{_SPACE}]+")
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECES = regex.compile(
    "|".join(_CONTRACTIONS)
    + rf"| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Characters whose class is the same in every version of Unicode in use; texts with others are cut by the library.
_FAMILIAR = re.compile("[\x00-\u052f\u2000-\u206f]*")
_NEVER = 1 << 30
_KNOWN_PIECES = 400_000
#: Longer pieces are rare and go through the programme one by one.
_LONG_PIECE = 400


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of texts and of all their prefixes, from a tokenizer's JSON description."""

    def __init__(self, description: str):
        known = json.loads(description)
        self._library = Tokenizer.from_str(description).pre_tokenizer
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in known["model"]["vocab"].items()}
        self.special = [t["content"] for t in known["added_tokens"]]
        self._split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._merges = {}
        parts = {}
        for rank, merge in enumerate(known["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[left + right]
            self._merges[ids[left], ids[right]] = rank
            parts.setdefault(whole, (ids[left], ids[right], rank))
        self._edges = tuple(self._edge_parts(ids.values(), parts, side) for side in (1, 0))
        # A token whose parts never meet when its bytes are encoded alone cannot start a piece or follow in one.
        self._ids = {token: i for token, i in ids.items() if i not in parts or self._fit(*parts[i])}
        self._index = SubstringIndex(self._ids)
        self._reach = {}
        for token in self._ids:
            self._reach[token[:2]] = max(self._reach.get(token[:2], 1), len(token))
        self._pair_keys = np.full(1 << 21, -1, dtype=np.int64)
        self._pair_fits = np.zeros(1 << 21, dtype=bool)
        self._size = max(ids.values()) + 1
        self._pieces: dict[str, bytes | tuple] = {}

    @staticmethod
    def _edge_parts(tokens, parts: dict, side: int) -> dict[int, list[tuple[int, int, int]]]:
        """Per token: the parts that lie at its right (1) or left (0) edge, with the ranks at which each comes and goes."""
        out = {}
        for token in tokens:
            chain, gone, part = [], _NEVER, token
            while part in parts:
                chain.append((part, parts[part][2], gone))
                gone = parts[part][2]
                part = parts[part][side]
            out[token] = [*chain, (part, -1, gone)]
        return out

    def _fit(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins the border between two tokens."""
        for a, a_comes, a_goes in self._edges[0][left]:
            for b, b_comes, b_goes in self._edges[1][right]:
                rank = self._merges.get((a, b))
                # Of equal ranks the merge further left goes first.
                if rank is not None and max(a_comes, b_comes) < rank < min(a_goes, until) and rank <= b_goes:
                    return False
        return True

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_fit` for many pairs, remembering those seen before."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (mix(pairs.astype(np.uint64)) >> np.uint64(43)).astype(np.int64)
        unknown = self._pair_keys[slots] != pairs
        out = self._pair_fits[slots]
        if unknown.any():
            new, place = np.unique(pairs[unknown], return_inverse=True)
            fits = np.array([self._fit(*divmod(p, self._size)) for p in new.tolist()], dtype=bool)
            out[unknown] = fits[place]
            at = (mix(new.astype(np.uint64)) >> np.uint64(43)).astype(np.int64)
            self._pair_keys[at] = new
            self._pair_fits[at] = fits
            clash = self._pair_keys[at] != new
            self._pair_keys[at[clash]] = -1
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Run the dynamic programme over pieces not seen yet, together for all of similar length."""
        new = pieces - self._pieces.keys()
        if len(self._pieces) + len(new) > _KNOWN_PIECES:
            self._pieces.clear()
            new = pieces
        pieces, words = list(new), [p.encode("utf-8", "surrogatepass") for p in new]
        for group in by_length(words):
            rows = [words[i] for i in group]
            counts = self._count(rows) if len(rows[-1]) <= _LONG_PIECE else map(self._count_one, rows)
            for i, word, row in zip(group, rows, counts):
                row = row[: len(word) + 1]
                self._pieces[pieces[i]] = row.astype(np.uint8).tobytes() if len(word) < 256 else tuple(row.tolist())

    def _count(self, words: list[bytes]) -> np.ndarray:
        """Token counts of every prefix of byte strings, which are sorted by length."""
        last = np.full((len(words[-1]) + 1, len(words)), -1, dtype=np.int32)
        counts = np.zeros(last.shape, dtype=np.int32)
        for start, end, rows, tokens in self._index.arcs(words):
            if start:
                fits = self._fits(last[start, rows], tokens)
                rows, tokens = rows[fits], tokens[fits]
            last[end, rows] = tokens
            counts[end, rows] = counts[start, rows] + 1
        return counts.T

    def _count_one(self, word: bytes) -> np.ndarray:
        """The same for one long string, step by step."""
        last, counts = [-1] * (len(word) + 1), np.zeros(len(word) + 1, dtype=np.int32)
        seen: dict[tuple[int, int], bool] = {}
        for start in range(len(word)):
            for end in range(start + 1, min(start + self._reach.get(word[start : start + 2], 1), len(word)) + 1):
                token = self._ids.get(word[start:end])
                if token is None:
                    continue
                pair = (last[start], token)
                if start and pair not in seen:
                    seen[pair] = self._fit(*pair)
                if not start or seen[pair]:
                    last[end], counts[end] = token, counts[start] + 1
        return counts

    def _pieces_of(self, text: str) -> list[str]:
        """The stretches of text that are encoded on their own."""
        if _FAMILIAR.fullmatch(text):
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def _parts(self, text: str) -> list[list[str] | None]:
        """The text's pieces between special tokens; None stands for a special token."""
        out, at = [], 0
        for m in self._split.finditer(text):
            out += [self._pieces_of(text[at : m.start()]), None]
            at = m.end()
        return [*out, self._pieces_of(text[at:])]

    def count_texts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text."""
        parts = [self._parts(t) for t in texts]
        self._learn({piece for text in parts for part in text if part for piece in part})
        known = self._pieces
        return [sum([1 if part is None else sum([known[p][-1] for p in part]) for part in text]) for text in parts]

    def prefix_counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:n]`` for every n from 0 to the text's length.

        A prefix may be cut into other pieces than the whole text: white space at its end is one piece, and half a
        contraction is an apostrophe and a letter. A special token counts from its last character on; before that,
        its characters are ordinary text.
        """
        out, total, begin = [0], 0, 0
        for part in self._parts(text):
            if part is None:
                end = self._split.match(text, len(out) - 1).end()
                plain = out[begin] + self.prefix_counts(text[begin : end - 1])
                out += plain[len(out) - begin :].tolist()
                total, begin = total + 1, end
                out.append(total)
                continue
            for piece in part:
                if piece[0] == "'" and piece in _CONTRACTIONS:
                    steps = [self._table(piece[0])[-1]]
                    steps += [steps[0] + self._table(piece[1:n])[-1] for n in range(2, len(piece))] + [self._table(piece)[-1]]
                else:
                    table = self._table(piece)
                    ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in piece]).tolist()
                    steps = [table[e] for e in ends]
                out += [total + s for s in steps]
                total += steps[-1]
        self._join_spaces(text, out)
        return np.array(out)

    def _join_spaces(self, text: str, counts: list[int]) -> None:
        """White space at the end of a prefix is one piece, though its last character may begin the next piece later."""
        for m in _SPACES.finditer(text):
            table = self._table(m[0])
            ends = np.cumsum([len(c.encode()) for c in m[0]]).tolist()
            for n, end in enumerate(ends, m.start() + 1):
                counts[n] = counts[m.start()] + table[end]

    def _table(self, piece: str) -> bytes | tuple:
        """Token counts of a piece after each of its bytes."""
        self._learn({piece})
        return self._pieces[piece]

    def longest_prefix(self, text: str, budget: int) -> int:
        """How many characters of the text fit into ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    Counts equal those of the tokenizer library for the same file, without added begin or end tokens; special
    tokens written in a text count as such. A null text counts as empty. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"description": file.read()})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The value lives as long as the Python worker, so the counter is built once for all of its tasks.
        held = shared.value
        if "counter" not in held:
            held["counter"] = PrefixCounter(held["description"])
        counter = held["counter"]
        for batch in batches:
            for first in range(0, len(batch), 500):
                texts = [t or "" for t in batch.column("text").slice(first, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, 500),
                        pa.array([len(t.encode()) for t in texts], pa.int64()),
                        pa.array(counter.count_texts(texts), pa.int64()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > LIMIT)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table; the vocabulary lies in ``TOKENIZER_DIR`` unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, VOCABULARY))
