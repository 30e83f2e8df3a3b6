"""Drawing documents by their likeness to target texts, against a plain count of all word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from fixturecast.llm import queries
from fixturecast.llm.resampling import resample, run_checksums
from tests.llm.tables import write_tables

SCHEMA = "doc_id long, text string, score int, id string"  # the last two only clash


def _features(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def _documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["Ärger", "ÄRGER", "don't", "A-b", "x", "snow man", "7up", "日本", "the", "_under_", "İ", "K"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(300)]
    texts += [None, "", "...", "one", "two words", "the " * 5000, *["all the same words, again and again. " * 4] * 40]
    return [(n * 7 % 1009, text, 5, None) for n, text in enumerate(texts)]


def test_checksums_of_runs():
    for text in ("", "One", "One two", "a b,c\x00d É f", "x" * 999 + " y"):
        words, sums = run_checksums(text.encode(), 3)
        assert (words, sorted(sums)) == (_features(text)[0], sorted(_features(text)[1]))


def test_draw_equals_a_plain_count(spark, scratch):
    rows, target = _documents(), [(1, "The Ärger again and again"), (2, None), (3, "7up snow man x")]
    folder = write_tables(spark, scratch, documents=(rows, SCHEMA), benchmark=(target, "item_id long, text string"))
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in queries.resampled_documents(spark, folder).collect()}

    features = {r[0]: _features(r[1]) for r in rows}
    source = Counter(f % 10000 for _, runs in features.values() for f in runs)
    wanted = Counter(f % 10000 for _, text in target for f in _features(text)[1])
    all_source, all_wanted = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(10000)]
    expected = {}
    for doc_id, (_, runs) in features.items():
        weight = sum(gain[f % 10000] for f in runs)
        uniform = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((i for i, (words, _) in features.items() if words >= 20), key=lambda i: (-expected[i][2], i))
    for place, doc_id in enumerate(able[: 5 * len(able) // 100], 1):
        expected[doc_id][3] = place
    assert found == {i: tuple(values) for i, values in expected.items()}
    assert sum(r[3] is not None for r in found.values()) == 5 * len(able) // 100 > 0


def test_draw_from_odd_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], SCHEMA), target).collect() == []
    twins = spark.createDataFrame([(None, "a b c", 0, ""), (4, "a b c", 0, ""), (4, "a b c", 0, "")], SCHEMA)
    found = resample(twins, target, percent=100, least_words=3).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and len({r.weight for r in found}) == 1
    assert len({r.score for r in found if r.doc_id == 4}) == 1
