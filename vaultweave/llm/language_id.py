"""Language identification by interpolated Kneser-Ney character models.

Each language's model is learned from its words, weighted by how often they occur, and
kept as sorted arrays of n-gram hashes with their counts beside them.  A text gets
the language with the lowest cross-entropy per character.  Texts that even their best
model finds unlikely, compared with the texts it was learned from, are marked as unsure.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored, text_slices
from vaultweave.llm.word_arrays import mix

ORDER = 4
UNKNOWN = "und"
# How sharply a lead in cross-entropy turns into a score.
SHARPNESS = 12.0
# Share of a language's own training texts that may be marked as unsure.
UNSURE_SHARE = 0.002
_START, _END = "\x02", "\x03"
_KNOWN_WORDS = 1_000_000
# Chance of a character that a language never had, before any discount.
_STRANGE = 1e-4
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def bare_word(token: str) -> str:
    """The letters of a token in lower case."""
    token = token.lower()
    return token if token.isalpha() else "".join(filter(str.isalpha, token))


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of rows of characters, all rows of one length."""
    result = np.full(len(codes), codes.shape[1] + 1, np.uint64)
    for k in range(codes.shape[1]):
        result = result * _PRIME + codes[:, k].astype(np.uint64)
    return mix(result)


def count_words(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its number ``n`` over all texts of ``labelled``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def words() -> pa.RecordBatch:
            merged = Counter()
            for lang, own in counts.items():
                for token, n in own.items():
                    merged[lang, bare_word(token)] += n
            counts.clear()
            rows = [(lang, word, n) for (lang, word), n in merged.items() if word]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = [pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["lang", "word", "n"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counts.setdefault(lang, Counter()).update(text.split())
                if sum(map(len, counts.values())) > _KNOWN_WORDS // 2:
                    yield words()
        yield words()

    counted = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_grams(words: DataFrame) -> DataFrame:
    """``lang``, ``gram`` of ``ORDER`` characters and its number ``n``; words are padded at the start."""
    padded = F.concat(F.lit(_START * (ORDER - 1)), F.col("word"), F.lit(_END))
    return (words.withColumn("padded", padded)
            .withColumn("place", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)))
            .groupBy("lang", F.expr(f"substring(padded, place, {ORDER})").alias("gram"))
            .agg(F.sum("n").alias("n")))


def count_levels(grams: DataFrame) -> DataFrame:
    """``lang``, ``length``, ``gram`` and its number ``n`` for each length from 1 to ``ORDER``.

    A shorter n-gram counts the different characters found before it (Kneser and Ney).
    """
    shorter = (grams.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))))
               .withColumn("before", F.expr(f"substring(gram, {ORDER} - length, 1)"))
               .groupBy("lang", "length", F.expr(f"substring(gram, {ORDER + 1} - length)").alias("gram"))
               .agg(F.count_distinct("before").alias("n")))
    return shorter.unionByName(grams.select("lang", F.lit(ORDER).alias("length"), "gram", "n"))


def _sorted_arrays(entries: DataFrame) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """For each language and length the sorted hashes of its keys, with one row of values for each.

    ``entries`` has ``lang``, ``length``, a key (all of one length have equally many characters)
    and numbers.  Tasks hash and pack what they have, so no task needs a whole language.
    """
    key, *numbers = entries.columns[2:]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (lang, length), own in rows.groupby(["lang", "length"]):
                codes = np.frombuffer("".join(own[key]).encode("utf-32-le", "replace"), np.uint32)
                codes = codes.reshape(len(own), len(codes) // len(own))
                yield pd.DataFrame({"lang": [lang], "length": [length], "hashes": [_hash(codes).tobytes()],
                                    "values": [own[numbers].to_numpy(np.float32).tobytes()]})

    parts: dict[tuple[str, int], list] = {}
    for row in entries.mapInPandas(pack, "lang string, length int, hashes binary, values binary").collect():
        parts.setdefault((row["lang"], row["length"]), []).append((row["hashes"], row["values"]))
    arrays = {}
    for which, own in parts.items():
        hashes, values = (b"".join(column) for column in zip(*own, strict=True))
        hashes = np.frombuffer(hashes, np.uint64)
        order = np.argsort(hashes)
        arrays[which] = hashes[order], np.frombuffer(values, np.float32).reshape(len(hashes), -1)[order]
    return arrays


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The values of each wanted hash; zeros for those that the table lacks."""
    keys, values = table
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[place] == wanted)[:, None], values[place], np.float32(0))


@dataclass
class Level:
    """The n-grams of one length: their counts, and the total and the variety after each context."""

    discount: float
    grams: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]


@dataclass
class LanguageModel:
    """One language, with a level for each length from 1."""

    lang: str
    levels: list[Level]

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last character of each row, given those before it.

        Each length takes a discount from its own counts and gives it to the next shorter one.
        """
        characters = self.levels[0].grams
        known = _look_up(characters, _hash(codes[:, -1:]))[:, 0] > 0
        chance = np.where(known, 1 / (len(characters[0]) + 1), _STRANGE)
        for length, level in enumerate(self.levels, 1):
            own = codes[:, ORDER - length:]
            count = _look_up(level.grams, _hash(own))[:, 0].astype(np.float64)
            total, kinds = _look_up(level.contexts, _hash(own[:, :-1])).astype(np.float64).T
            longer = np.maximum(count - level.discount, 0) + level.discount * kinds * chance
            chance = np.where(total > 0, longer / np.maximum(total, 1), chance)
        return chance


def fit_models(words: DataFrame) -> list[LanguageModel]:
    """A model for each language, by name, from ``lang``, ``word`` and its number ``n``."""
    counts = stored(count_levels(stored(count_grams(words), "language_grams")), "language_counts")
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when(once > 0, F.least(F.lit(0.95), F.greatest(F.lit(0.05), once / (once + 2 * twice))))
    # One row for each language and length.
    discounts = counts.groupBy("lang", "length").agg(F.coalesce(discount, F.lit(0.5)).alias("discount")).collect()
    grams = _sorted_arrays(counts.select("lang", "length", "gram", "n"))
    contexts = _sorted_arrays(counts.groupBy("lang", "length", F.expr("substring(gram, 1, length - 1)").alias("key"))
                              .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")))
    models: dict[str, LanguageModel] = {}
    for row in sorted(discounts, key=lambda r: (r["lang"], r["length"])):
        which = row["lang"], row["length"]
        models.setdefault(row["lang"], LanguageModel(row["lang"], [])).levels.append(
            Level(row["discount"], grams[which], contexts[which]))
    return list(models.values())


def learn_models(labelled: DataFrame) -> list[LanguageModel]:
    """A model for each language of ``labelled`` (``lang`` and ``text``), by name.

    All texts and all their n-grams count; rows with a null are left out.  The models hold 12
    bytes for each different n-gram of up to ``ORDER`` letters and 16 for each different context,
    so they grow with the variety of the words and not with the number of texts.
    """
    return fit_models(count_words(labelled))


class _Words(dict):
    """Maps a token to its slot; new tokens wait in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, token: str) -> int:
        self[token] = slot = len(self)
        self.new.append(token)
        return slot


class TextScorer:
    """Cross-entropies of texts under all models; each distinct token is scored once."""

    def __init__(self, models: list[LanguageModel]) -> None:
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.words = _Words()
        self.scores = np.zeros((0, len(self.models) + 1), np.float32)

    def _learn(self) -> None:
        tokens, self.words.new = self.words.new, []
        if not tokens:
            return
        words = [bare_word(token) for token in tokens]
        sizes = np.array([len(word) + 1 if word else 0 for word in words])
        pad = _START * (ORDER - 1)
        codes = np.frombuffer("".join(f"{pad}{w}{_END}" for w in words if w).encode("utf-32-le", "replace"), np.uint32)
        full = sizes[sizes > 0]
        row = np.repeat(np.flatnonzero(sizes), full)
        # Character i of a word ends a window that starts ORDER - 1 characters before it.
        first = np.repeat(np.cumsum(full + ORDER - 1) - (full + ORDER - 1) - (np.cumsum(full) - full), full)
        windows = codes[(first + np.arange(len(row)))[:, None] + np.arange(ORDER)]
        _, example, which = np.unique(_hash(windows), return_index=True, return_inverse=True)
        scores = np.zeros((len(words), len(self.models) + 1), np.float32)
        for k, model in enumerate(self.models):
            scores[:, k] = np.bincount(row, np.log(model.chances(windows[example]))[which], len(words))
        scores[:, -1] = sizes
        self.scores = np.concatenate((self.scores, scores))

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per character of each text and model; NaN for texts without letters."""
        if len(self.words) > _KNOWN_WORDS:
            self._forget()
        slots = [np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))
                 for tokens in ((text or "").split() for text in texts)]
        self._learn()
        totals = np.array([self.scores[slot].sum(axis=0, dtype=np.float64) for slot in slots])
        with np.errstate(invalid="ignore", divide="ignore"):
            return -totals[:, :-1] / totals[:, -1:]


def predict(documents: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """``lang_pred``, ``score`` and ``entropy`` for every row's ``text``; columns of other names stay.

    ``score`` from 0 to 1 tells how far the best language leads.  Texts without a letter,
    null ones among them, are ``und`` with score 0 and a null entropy, as is every text if
    there are no models.  Equal entropies go to the language first by name.
    """
    documents = documents.drop("lang_pred", "score", "entropy")
    schema = documents.drop("text").schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("entropy", "double")):
        schema = schema.add(name, kind)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(models)
        langs = np.array([m.lang for m in models] + [UNKNOWN], object)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = {"lang_pred": [UNKNOWN] * part.num_rows, "score": np.zeros(part.num_rows),
                         "entropy": [None] * part.num_rows}
                if models:
                    entropy = scorer.entropies(part.column("text").to_pylist())
                    void = np.isnan(entropy[:, 0])
                    entropy[void] = 0
                    best = entropy.min(axis=1)
                    lead = 1 / np.exp(SHARPNESS * (best[:, None] - entropy)).sum(axis=1)
                    found = {"lang_pred": langs[np.where(void, len(models), entropy.argmin(axis=1))],
                             "score": np.where(void, 0.0, lead)}
                    found["entropy"] = pa.array(best, pa.float64(), mask=void)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[c], pa.string() if c == "lang_pred" else pa.float64())
                     if c in found else part.column(c) for c in names], names=names)

    return documents.mapInArrow(run, schema)


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labelled documents that aren't ``held_out`` and predict all of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``sure``.  A text is
    unsure if its entropy lies above that of nearly all training texts of its predicted
    language.  A document with a null ``doc_id`` is not held out, nor learned from if that
    leaves ``held_out`` null.
    """
    marked = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                              F.col("lang").alias("label"), "text")
    models = learn_models(marked.where("not held_out").select(F.col("label").alias("lang"), "text"))
    scored = stored(predict(marked, models), "language_scores")
    limits = (scored.where("not held_out and label = lang_pred").groupBy("lang_pred")
              .agg(F.percentile_approx("entropy", 1 - UNSURE_SHARE, 10_000).alias("limit")))
    # One limit for each model, so they are few at any number of documents.
    return scored.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score",
        F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(False)).alias("sure"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(read_table(spark, source_dir, "documents"), held_out)
