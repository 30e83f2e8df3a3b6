"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over the letters of its words. The models lie in
sorted arrays of hashed character runs. A text gets the language with the lowest cross-entropy per
letter, and is rejected where even that is far above what texts of the language have.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices
from fixturecast.llm.word_index import PRIME, WordSums, cut, kept, text_bytes

UNKNOWN = "und"
ORDER = 4  # characters of the longest run
EDGE = "\x02"  # stands before and after each word
_WORD = re.compile(r"[^\W\d_]+")
# Letters up to which a text's cross-entropy still settles; shorter texts may stray further.
SETTLED_LETTERS = 200


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for the run of ``length`` characters that ends at each position (from length - 1 on)."""
    out = np.full(len(codes) - length + 1, length, np.uint64)
    for n in range(length):
        out = (out ^ codes[n : len(codes) - length + 1 + n].astype(np.uint64)) * PRIME
        out ^= out >> np.uint64(31)
    return out


def _padded(word: str) -> str:
    return EDGE * (ORDER - 1) + word + EDGE


@dataclass(frozen=True)
class Level:
    """Runs of one length: for each language the discounted share of the last character after the
    others (``seen``), and the weight left for shorter runs after those others (``rest``)."""

    runs: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    levels: tuple[Level, ...]
    uniform: float
    usual: np.ndarray  # mean cross-entropy of each language's own texts
    stray: np.ndarray  # how far above it they go, times the root of their letters
    sharpness: float
    key: int  # tells models apart in a worker process

    def word_costs(self, words: list[bytes]) -> np.ndarray:
        """For each word: the bits of its letters under every language, and their number."""
        # Signs such as a fraction count as word characters, but are no letters.
        parts = [[part for part in _WORD.findall(word.decode().lower()) if any(map(str.isalpha, part))] for word in words]
        texts = [_padded(part) for of_word in parts for part in of_word]
        out = np.zeros((len(words), len(self.languages) + 1))
        if not texts:
            return out
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.array(list(map(len, texts)))
        owner = np.repeat(np.repeat(np.arange(len(words)), list(map(len, parts))), lengths)
        within = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = np.flatnonzero(within >= ORDER - 1)  # letters and the edge after them
        share = np.full((len(at), len(self.languages)), self.uniform)
        for length, level in enumerate(self.levels, 1):
            run = _run_hashes(codes, length)[at - length + 1]
            before = _run_hashes(codes, length - 1)[at - length + 1] if length > 1 else np.zeros(len(at), np.uint64)
            share = _rows(level.runs, level.seen, run, 0.0) + _rows(level.contexts, level.rest, before, 1.0) * share
        for n, bits in enumerate(-np.log2(share).T):
            out[:, n] = np.bincount(owner[at], bits, len(words))
        out[:, -1] = np.bincount(owner[at], minlength=len(words))
        return out

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the best language's number (-1 without letters), its cross-entropy, its
        score from 0 to 1, and whether it is rejected. A model without languages gives -1 and zeros,
        and rejects only texts without letters."""
        costs = kept(("language", self.key), lambda: WordSums(self.word_costs, np.float64, len(self.languages) + 1))
        data, offsets = text_bytes(texts)
        sums = costs.sums(cut(data, offsets, np.flatnonzero((data == 32) | (data == 10)), 1))
        letters = sums[:, -1]
        if not self.languages:
            return np.full(len(sums), -1), np.zeros(len(sums)), np.zeros(len(sums)), letters == 0
        entropy = sums[:, :-1] / np.maximum(letters, 1)[:, None]
        best = entropy.argmin(axis=1)
        low = entropy.min(axis=1)
        score = np.where(letters > 0, 1 / np.exp((low[:, None] - entropy) * self.sharpness).sum(axis=1), 0.0)
        most = self.usual[best] + self.stray[best] / np.sqrt(np.clip(letters, 1, SETTLED_LETTERS))
        return np.where(letters > 0, best, -1), low, score, (letters == 0) | (low > most)


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[found] == wanted)[:, None], values[found], default)


def _levels(counts: dict[str, dict[str, int]], languages: tuple[str, ...]) -> tuple[Level, ...]:
    """``counts``: for each language how often each run of ORDER characters occurs. Shorter runs
    count in how many different ways they continue a character before them."""
    levels = []
    for length in range(ORDER, 0, -1):
        runs = sorted(set().union(*counts.values()))
        contexts = sorted({run[:-1] for run in runs})
        row, context_row = ({x: n for n, x in enumerate(names)} for names in (runs, contexts))
        seen, rest = np.zeros((len(runs), len(languages))), np.ones((len(contexts), len(languages)))
        for column, language in enumerate(languages):
            own = counts[language]
            values = np.fromiter(own.values(), float, len(own))
            at = np.fromiter((row[run] for run in own), int, len(own))
            before = np.fromiter((context_row[run[:-1]] for run in own), int, len(own))
            once, twice = (values == 1).sum(), (values == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            total = np.bincount(before, values, len(contexts))
            seen[at, column] = np.maximum(values - discount, 0) / total[before]
            there = total > 0
            rest[there, column] = (np.bincount(before, np.minimum(values, discount), len(contexts)) / np.maximum(total, 1))[there]
        run_hashes, context_hashes = _text_hashes(runs, length), _text_hashes(contexts, length - 1)
        order, context_order = np.argsort(run_hashes), np.argsort(context_hashes)
        levels.append(Level(run_hashes[order], seen[order], context_hashes[context_order], rest[context_order]))
        shorter = {}
        for language in languages:
            shorter[language] = {}
            for run in counts[language]:
                shorter[language][run[1:]] = shorter[language].get(run[1:], 0) + 1
        counts = shorter
    return tuple(levels[::-1])


def _text_hashes(texts: list[str], length: int) -> np.ndarray:
    if length == 0:
        return np.zeros(len(texts), np.uint64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return _run_hashes(codes, length)[::length]


def fit_languages(
    texts: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    most_texts: int = 2000,
    rejected: float = 0.001,
) -> LanguageModel:
    """Learns from about ``most_texts`` texts of each language, chosen by a hash of the text; a
    fifth of them only sets the limits beyond which a text is rejected.

    ``rejected``: the share of a language's own texts that may lie beyond its limit, before the
    limit is widened to 2.5 times its distance. Null texts and languages are left out.
    With nothing to learn from, the model has no languages.
    """
    rows = texts.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), (), 1.0, np.zeros(0), np.zeros(0), 1.0, 0)
    languages = tuple(sorted(sizes))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, most_texts / sizes[name]) * 1_000_000)))
    chosen = rows.withColumn("draw", draw).where(F.col("draw") < share[F.col("lang")])
    is_check = F.pmod(F.col("draw"), F.lit(5)) == 0
    words = chosen.where(~is_check).select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    padded = F.concat(F.lit(EDGE * (ORDER - 1)), "word", F.lit(EDGE))
    runs = (
        words.groupBy("lang", "word")
        .count()
        .select("lang", "count", padded.alias("word"))
        .select("lang", "count", F.explode(F.expr(f"transform(sequence(1, length(word) - {ORDER - 1}), n -> substring(word, n, {ORDER}))")).alias("run"))
        .groupBy("lang", "run")
        .agg(F.sum("count").alias("count"))
    )
    counts: dict[str, dict[str, int]] = {name: {} for name in languages}
    for lang, run, count in runs.collect():  # as many as the bounded sample has
        counts[lang][run] = count
    characters = {run[-1] for own in counts.values() for run in own}
    model = LanguageModel(
        languages,
        _levels(counts, languages) if characters else (),
        1 / (len(characters) + 1000),  # room for letters never seen
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
        1.0,
        hash(tuple(sorted((name, run, n) for name, own in counts.items() for run, n in own.items()))),
    )

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column(1))
        sums = WordSums(model.word_costs, np.float64, len(languages) + 1).sums(cut(data, offsets, np.flatnonzero((data == 32) | (data == 10)), 1))
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(sums.tolist(), pa.list_(pa.float64()))], ["lang", "sums"])

    measured = map_slices(chosen.where(is_check).select("lang", "text"), measure, "lang string, sums array<double>").collect()
    return _calibrated(model, [(languages.index(lang), np.array(sums)) for lang, sums in measured if sums[-1] > 0], rejected)


def _calibrated(model: LanguageModel, measured: list[tuple[int, np.ndarray]], rejected: float) -> LanguageModel:
    usual, stray = model.usual.copy(), model.stray.copy()
    gaps = []
    for n in range(len(model.languages)):
        own = [(sums[n] / sums[-1], sums[-1]) for language, sums in measured if language == n and sums[:-1].argmin() == n]
        if own:
            entropy, letters = np.array(own).T
            usual[n] = np.average(entropy, weights=np.minimum(letters, SETTLED_LETTERS))
            excess = (entropy - usual[n]) * np.sqrt(np.minimum(letters, SETTLED_LETTERS))
            stray[n] = 2.5 * max(np.quantile(excess, 1 - rejected, method="higher"), np.sqrt(SETTLED_LETTERS) / 2)
    for language, sums in measured:
        gaps.append(((sums[:-1] - sums[language]) / sums[-1]))
    sharpness = 1.0
    if gaps:  # the sharpness under which the scores tell the true languages best
        gap = np.array(gaps)
        sharpness = min((2.0**n for n in range(-2, 8)), key=lambda s: np.log(np.exp(np.minimum(-gap * s, 500)).sum(axis=1)).mean())
    return replace(model, usual=usual, stray=stray, sharpness=sharpness)


def identify_languages(texts: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, lang_pred, score, bits_per_letter, rejected) for each text.

    Texts that are null or have no letters are ``und`` with score 0, and rejected. Others
    get one of the learnt languages; ties go to the first by name. If the model has none, they are
    ``und`` too, but not rejected. Repeated rows stay; other
    columns are ignored. No rows give no rows.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = np.array([*model.languages, UNKNOWN], object)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        best, entropy, score, rejected = model.judge(part.column(1))
        columns = [part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy), pa.array(rejected)]
        return pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "bits_per_letter", "rejected"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, bits_per_letter double, rejected boolean"
    return map_slices(rows, run, schema).withColumnRenamed("id", id_column)
