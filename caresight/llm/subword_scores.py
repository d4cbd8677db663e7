"""Document likelihood under lattices of subwords.

A text is a sequence of words and one end. A word's probability has two parts.
Words of the training texts keep their share of all words, less a discount. What
the discounts free goes to spelling: the word is put together from entries of an
existing subword vocabulary, and the probabilities of all ways to do so are
added up by forward recursion in log space. The vocabulary's entries start
with probabilities by their rank and are weighed anew by how often the training
words, each taken once, are expected to use them.

Each language of the training texts has its own probabilities. A text's
language is not asked for: its probability adds up those under every language.

Word counts cover all training texts, so the table of counts grows with them
and is joined to the documents by word. The most frequent words are few and
make up most of a text; they are looked up in the tasks, and only the others
are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.labelled import held_out
from caresight.llm.substrings import SubstringIndex, by_length
from caresight.llm.words import split_words, text_slices, word_strings
from caresight.sources.readers import table_path
from caresight.sources.sinks import run_dir, store_table

VOCABULARY = "piece_bpe_32k.model"
#: Held out from training: documents whose CRC-32 leaves this remainder.
MODULUS, LEFT_OUT = 7, 2
#: Words looked up in the tasks instead of by a join (a few numbers each).
FREQUENT_WORDS = 300_000
#: Rounds of weighing the vocabulary.
ROUNDS = 3
#: The most frequent languages have their own probabilities; all others share one more set.
LANGUAGES = 7
#: Entries longer than this are left out; longer words are spelled in stretches of ``STRETCH`` bytes.
LONGEST_PIECE, STRETCH = 16, 240


def read_pieces(path: str) -> list[bytes]:
    """Distinct entries of a vocabulary file in order of rank, in lower case, a space marking the start of a word.

    Single bytes are added at the end, so that every word can be spelled.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ")
            if " " not in piece[1:]:
                pieces.append(piece.encode().lower())
    pieces += [bytes([b]) for b in range(256)]
    return [p for p in dict.fromkeys(pieces) if len(p) <= LONGEST_PIECE]


@dataclass
class Speller:
    """Subword probabilities per language: of entries that start a word, of those that go on, and of ending after each.

    ``weights`` has a row per vocabulary entry and a column per language, ``stop`` a number per language.
    """

    pieces: list[bytes]
    weights: np.ndarray
    stop: np.ndarray

    @classmethod
    def by_rank(cls, pieces: list[bytes], languages: int) -> Speller:
        rank = 1 / (np.arange(len(pieces)) + 10.0)
        return cls(pieces, np.repeat(rank[:, None], languages, axis=1), np.full(languages, 0.3))

    def __post_init__(self):
        self._index = SubstringIndex({p: i for i, p in enumerate(self.pieces)})
        starts = np.array([p.startswith(b" ") for p in self.pieces])[:, None]
        total = np.where(starts, (self.weights * starts).sum(axis=0), (self.weights * ~starts).sum(axis=0))
        self._log = np.log(self.weights / total) + np.where(starts, 0, np.log(1 - self.stop))

    def log_probabilities(self, words: list[str], counted: np.ndarray | None = None, uses: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of each word's probability in each language, over all its spellings.

        ``uses``, if given, gains how often each language's words (those ``counted``) use each vocabulary entry.
        """
        spelled = [b" " + w.encode() for w in words]
        parts = [(i, w[a : a + STRETCH]) for i, w in enumerate(spelled) for a in range(0, len(w), STRETCH)]
        owners, strings = np.array([i for i, _ in parts], dtype=np.int64), [s for _, s in parts]
        out = np.tile(np.log(self.stop), (len(words), 1))
        for group in by_length(strings):
            rows = owners[group]
            np.add.at(out, rows, self._forward([strings[i] for i in group], None if uses is None else counted[rows], uses))
        return out

    def _forward(self, strings: list[bytes], counted: np.ndarray | None, uses: np.ndarray | None) -> np.ndarray:
        lengths = np.array([len(s) for s in strings])
        rows_at = np.arange(len(strings))
        reach = np.full((lengths[-1] + 1, len(strings), len(self.stop)), -np.inf)
        reach[0] = 0
        arcs = []
        for start, end, rows, ids in self._index.arcs(strings):
            reach[end, rows] = np.logaddexp(reach[end, rows], reach[start, rows] + self._log[ids])
            if uses is not None:
                arcs.append((start, end, rows, ids))
        total = reach[lengths, rows_at]
        if uses is not None:
            rest = np.full_like(reach, -np.inf)
            rest[lengths, rows_at] = 0
            for start, end, rows, ids in reversed(arcs):
                step = self._log[ids] + rest[end, rows]
                rest[start, rows] = np.logaddexp(rest[start, rows], step)
                share = np.exp(reach[start, rows] + step - total[rows]) * counted[rows]
                for language in range(len(self.stop)):
                    uses[:, language] += np.bincount(ids, weights=share[:, language], minlength=len(uses))
        return total


def _word_counts(languages: int):
    """Each slice's distinct words with their number in the training texts of each language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column("language").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column("text"), 16_000_000):
                words = split_words(data, offsets)
                hashes, chosen, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                # Held-out texts have no language (-1): their words are listed, but not counted.
                cell = place * (languages + 1) + language[first:last][words.owner()] + 1
                table = np.bincount(cell, minlength=len(hashes) * (languages + 1)).reshape(-1, languages + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), word_strings(data, words, chosen), *map(pa.array, table[:, 1:].T)],
                    names=["hash", "word", *(f"n{i}" for i in range(languages))],
                )

    return counts


def _columns(batch: pa.RecordBatch, name: str, languages: int) -> np.ndarray:
    return np.column_stack([batch.column(f"{name}{i}").to_numpy() for i in range(languages)])


def fit_speller(spark: SparkSession, words: DataFrame, pieces: list[bytes], languages: int) -> Speller:
    """Weigh the vocabulary by its expected use in each language's training words (``word, n0, n1, ...``), each taken once."""
    speller = Speller.by_rank(pieces, languages)
    starts = np.array([p.startswith(b" ") for p in pieces])
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((pieces, speller.weights, speller.stop))

        def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, uses = Speller(*shared.value), np.zeros((len(shared.value[0]), languages))
            for batch in batches:
                known.log_probabilities(batch.column("word").to_pylist(), _columns(batch, "n", languages) > 0, uses)
            piece, language = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(uses[piece, language])], names=["piece", "language", "uses"]
            )

        uses = words.drop("hash").mapInArrow(used, "piece long, language long, uses double")
        # At most one row per vocabulary entry and language.
        table = uses.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow()
        weights = np.full((len(pieces), languages), 0.01)
        weights[table["piece"].to_numpy(), table["language"].to_numpy()] += table["uses"].to_numpy()
        speller = Speller(pieces, weights, np.clip(weights[starts].sum(axis=0) / weights.sum(axis=0), 0.01, 0.99))
    return speller


def discounts(kinds: list[int]) -> list[float]:
    """What words seen once, twice and more often lose, from how many words were seen one to four times."""
    if not all(kinds):
        return [0.5, 0.75, 0.9]
    y = kinds[0] / (kinds[0] + 2 * kinds[1])
    return [float(np.clip(i + 1 - (i + 2) * y * kinds[i + 1] / kinds[i], 0.05, i + 0.95)) for i in range(3)]


def score_texts(docs: DataFrame, vocabulary_path: str, language: str = "lang") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and may have a column that names the language, which is used in training only.
    The model learns from the documents that are not held out. Tokens are the words, with A to Z in lower case, and
    one end per text. ``score`` is the base-10 logarithm of the text's probability under the subword lattices,
    ``base_score`` that of plain word counts plus one. ``n_known`` counts tokens that training texts hold. A null
    text is empty: it has the end alone. A row without an id is held out. Without any training text all words are
    spelled. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "subword_scores")
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("")) if language in docs.columns else F.lit("")
    training = ~F.coalesce(held_out(MODULUS, LEFT_OUT), F.lit(True))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", spoken.alias("spoken")
    )
    common = texts.where(training).groupBy("spoken").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "spoken").limit(LANGUAGES).collect()
    names = [r["spoken"] for r in common]
    languages = len(names) + 1
    place = F.coalesce(*[F.when(F.col("spoken") == n, i) for i, n in enumerate(names)], F.lit(len(names)))
    marked = texts.select("text", F.when(training, place).otherwise(-1).cast("long").alias("language"))
    all_n = [f"n{i}" for i in range(languages)]

    counted = marked.mapInArrow(_word_counts(languages), f"hash long, word string, {', '.join(f'{n} long' for n in all_n)}")
    words = store_table(counted.groupBy("hash", "word").agg(*[F.sum(n).alias(n) for n in all_n]), f"{folder}/words")
    everywhere = sum(F.col(n) for n in all_n)
    seen = words.where(everywhere > 0)
    facts = words.agg(
        F.count_if(everywhere > 0),
        *[F.coalesce(F.sum(n), F.lit(0)) for n in all_n],
        *[F.count_if(F.col(n) == k) for n in all_n for k in range(1, 5)],
        *[F.count_if(F.col(n) > 0) for n in all_n],
    ).first()
    word_totals = np.array(facts[1 : languages + 1], dtype=float)
    kinds_by_count = np.array(facts[languages + 1 : 5 * languages + 1]).reshape(languages, 4)
    kinds = np.array(facts[5 * languages + 1 :])
    ends = np.zeros(languages)
    for r in marked.where("language >= 0").groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect():
        ends[r["language"]] = r["n"]
    all_ends = int(ends.sum())
    tokens, distinct = int(word_totals.sum()) + all_ends, facts[0] + (all_ends > 0)

    speller = fit_speller(spark, seen, read_pieces(vocabulary_path), languages)
    cuts = np.array([[0.0, *discounts(row.tolist())] for row in kinds_by_count])
    freed = (cuts[:, 1:3] * kinds_by_count[:, :2]).sum(axis=1) + cuts[:, 3] * (kinds - kinds_by_count[:, :2].sum(axis=1))
    spelled = np.where(word_totals > 0, freed / np.maximum(word_totals, 1), 1.0)
    end = (ends + 1) / (ends + word_totals + 2)
    prior = (ends + 0.01) / (ends + 0.01).sum()
    shared = spark.sparkContext.broadcast((speller.pieces, speller.weights, speller.stop))
    base_log = float(np.log10(tokens + distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Speller(*shared.value)
        for batch in batches:
            n = _columns(batch, "n", languages)
            spelling = np.log(spelled) + known.log_probabilities(batch.column("word").to_pylist())
            with np.errstate(divide="ignore"):
                whole = np.log((n - cuts[np.arange(languages), np.minimum(n, 3)]) / np.maximum(word_totals, 1))
            score = (np.logaddexp(whole, spelling) + np.log1p(-end)) / np.log(10)
            total = n.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), pa.array(total), pa.array(np.log10(total + 1) - base_log), *map(pa.array, score.T)],
                names=["hash", "n", *sums],
            )

    sums = ["base", *(f"score{i}" for i in range(languages))]
    doubles = ", ".join(f"{c} double" for c in sums)
    scores = store_table(words.mapInArrow(scored, f"hash long, n long, {doubles}"), f"{folder}/word_scores")
    frequent = scores.orderBy(F.col("n").desc(), "hash").limit(FREQUENT_WORDS).toArrow().sort_by("hash")
    head = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("hash", "n", *sums)])
    looked_up = store_table(
        texts.select("row", "doc_id", "text").mapInArrow(
            _frequent_sums(head, sums), f"row long, doc_id long, hash long, tokens long, known long, {doubles}"
        ),
        f"{folder}/texts",
    )
    rest = (
        looked_up.where("hash is not null")
        .select("row", "hash", "tokens")
        .join(scores, "hash")
        .select(
            "row",
            F.lit(None).cast("long").alias("doc_id"),
            "tokens",
            F.when(F.col("n") > 0, F.col("tokens")).otherwise(0).alias("known"),
            *[(F.col("tokens") * F.col(c)).alias(c) for c in sums],
        )
    )
    whole = looked_up.where("hash is null").drop("hash").unionByName(rest).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("tokens", "known", *sums)]
    )
    under = F.array(*[F.col(f"score{i}") + F.lit(float(np.log10(end[i] * prior[i]))) for i in range(languages)])
    best = F.array_max("under")
    added = F.aggregate("under", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best))
    return whole.withColumn("under", under).select(
        "doc_id",
        F.coalesce(held_out(MODULUS, LEFT_OUT), F.lit(True)).alias("held_out"),
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + (1 if all_ends else 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.lit(float(np.log10(all_ends + 1)) - base_log)).alias("base_score"),
        (best + F.log10(added)).alias("score"),
    )


def _frequent_sums(head, columns: list[str]):
    """Per text one row with the sums over its frequent words, and one row for each other word with its number."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, *values = head.value
        names = ["row", "doc_id", "hash", "tokens", "known", *columns]
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                size = last - first
                words = split_words(data, offsets)
                owner, keys = words.owner(), words.hashes.view(np.int64)
                kinds, place = np.unique(keys, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, kinds), max(len(hashes) - 1, 0))
                found = (hashes[at] == kinds)[place] if len(hashes) else np.zeros(len(keys), dtype=bool)
                at, whose = at[place[found]], owner[found]
                rows, ids = (batch.column(c).slice(first, size) for c in ("row", "doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows,
                        ids,
                        pa.nulls(size, pa.int64()),
                        pa.array(np.bincount(whose, minlength=size)),
                        pa.array(np.bincount(whose[n[at] > 0], minlength=size)),
                        *[pa.array(np.bincount(whose, weights=v[at], minlength=size).astype(float)) for v in values],
                    ],
                    names=names,
                )
                rare, many = np.unique(owner[~found] * len(kinds) + place[~found], return_counts=True)
                if len(rare):
                    text, many = pa.array(rare // len(kinds)), pa.array(many)
                    zero = pa.array(np.zeros(len(rare)))
                    yield pa.RecordBatch.from_arrays(
                        [rows.take(text), ids.take(text), pa.array(kinds[rare % len(kinds)]), many, many, *[zero] * len(columns)],
                        names=names,
                    )

    return sums


def score_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document of the ``documents`` table; the vocabulary lies in ``TOKENIZER_DIR`` unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, VOCABULARY))
