"""Near-duplicates, quality, language and main texts, against plain versions and held-out labels."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from corpus_pipeline import keep_known_languages
from fixturecast.llm.language import fit_languages, identify_languages
from fixturecast.llm.main_text import main_text, extract_main_text
from fixturecast.llm.quality import fit_quality, rising, score_quality, statistics, text_statistics
from fixturecast.llm.queries import document_languages
from fixturecast.llm.simhash import FULL_CELL, drop_near_duplicates, near_duplicates, near_links


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[n : n + 3]) for n in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], most_bits: int) -> list[int]:
    """For each fingerprint the first place of its group, by comparing all pairs."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most_bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(2)
    texts: list = [None, "", "One", "one", "two words"]
    for _ in range(60):
        words = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(300)]
        for _ in range(3):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = "changed"
    rows = [(n, text, 0) for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(4)
    prints = [plain_fingerprint(text or "") for text in texts]
    expected = groups_of(prints, 2)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(table).collect()}
    assert got == {n: (prints[n], expected[n]) for n in range(len(texts))}
    kept = drop_near_duplicates(table.unionByName(table.where("doc_id < 9")))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))
    assert near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits", [0, 1, 2])
def test_links_in_full_cells_keep_groups_whole(spark, most_bits):
    draw = random.Random(4)
    # Two bits that move within a segment leave its count alone: all these share one cell.
    prints = {sum(1 << (4 * n + draw.randrange(2)) for n in range(16)) for _ in range(12 * FULL_CELL)}
    prints = sorted(prints | {(1 << 63) - 1, 1 << 63, (1 << 64) - 1})
    signed = [(p + (1 << 63)) % (1 << 64) - (1 << 63) for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), most_bits).collect()
    group = list(range(len(prints)))
    place = {p: n for n, p in enumerate(signed)}
    for a, b in links:
        assert (a ^ b).bit_count() <= most_bits if (a < 0) == (b < 0) else True
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == groups_of(prints, most_bits)


def test_quality_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").withColumnRenamed("doc_id", "id")
    described = statistics(documents)
    model = fit_quality(described.join(labels.where("id % 3 <> 1"), "id"), "quality")
    scored = score_quality(described, model).join(labels.where("id % 3 = 1"), "id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.9
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x" * 300_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(statistics(odd), model).collect())
    assert score_quality(statistics(odd), fit_quality(described.join(labels.limit(0), "id"), "quality")).first().score == 0.5


def test_isotonic_regression():
    assert rising(np.array([1.0, 3, 2, 2, 5]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 2.25, 2.25, 2.25, 5]


def test_languages_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_languages(documents.where("doc_id % 5 <> 0"))
    found = identify_languages(documents.where("doc_id % 5 = 0"), model).join(documents, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3! \u00bd \u00b2 \u2460"), (4, "qqxxzz " * 400)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [got[n].lang_pred for n in (1, 2, 3)] == ["und"] * 3 and all(r.rejected for r in got.values())
    assert identify_languages(odd.limit(0), model).count() == 0


def test_languages_without_any_to_learn_from(spark, scratch):
    rows = [(1, "Some words", None), (2, "12 + 3!", None), (3, None, "en"), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name, documents, kept in (("null", table, [1]), ("empty", table.limit(0), [])):
        documents.write.parquet(f"{scratch}/{name}/documents.parquet")
        found = document_languages(spark, f"{scratch}/{name}").collect()
        assert sorted((r.doc_id, r.lang_pred, r.score, r.rejected) for r in found) == [
            (r.doc_id, "und", 0.0, r.doc_id not in kept) for r in documents.orderBy("doc_id").collect()
        ]
        assert [r.doc_id for r in keep_known_languages(spark, documents, scratch).collect()] == kept


# Made-up pages.
LONG = "A sentence with some words that goes on for a while and then ends. " * 3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<article><p>a &amp;lt; b&nbsp;c<p>d<br>e", "a &lt; b c d e"),
        ("<nav><a href='/'>Home</a></nav><article><h1>T</h1><p>One.</p><aside>More</aside><form>Send</form></article>", "T One."),
        (f"<main><p>{LONG}</p></main><section id=comments><article><p>{LONG}</p></article></section>", LONG.strip()),
        (f"<script>var t='<p>no</p>'</script><div class='cookie-notice'>{LONG}</div><article><p>{LONG}</p></article>", LONG.strip()),
        (f"<div class=menu><a>A</a></div><h1>A headline</h1><p>{LONG}</p><div class=footer>{LONG}</div>", "A headline " + LONG.strip()),
        ("<article><p title='a > b'>x</p><!-- <p>y</p> --></article>", "x"),
        (f"<div class='content has-sidebar'><article><p>{LONG}</p></article><div class=sidebar>{LONG}</div></div>", LONG.strip()),
        (f"<article><div class='entry has-sidebar'><p>{LONG}</p><div class=related>More</div></div></article>", LONG.strip()),
        (f"<div class='with-widgets'><p>{LONG}</p></div><div class=sidebar>Some more</div>", LONG.strip()),
        ("<article>" + f"<div class='elementor-widget-container'><p>{LONG}</p></div>" * 3 + "</article>", " ".join([LONG.strip()] * 3)),
        ("<h1>A note</h1><p>Short one.</p><p>And another.</p><nav>Menu</nav>", "A note Short one. And another."),
        (f"<article><p>{LONG}</p><ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul></article>", LONG.strip() + " First source Second source"),
        ("<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds.</p></article>", "So a=2 holds."),
        (f"<div class='site-header'>The name of this site</div><p>{LONG}</p>", LONG.strip()),
        (f"<article><p>{LONG}</p></article><div id=comments>" + f"<article><p>{LONG * 3}</p></article>" * 3 + "</div>", LONG.strip()),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_nested_pages_take_time_in_proportion():
    def seconds(depth: int) -> float:
        start = time.process_time()
        main_text("<div>" * depth + "</li>" * depth + "text")
        return time.process_time() - start

    assert seconds(80_000) < 5  # each end tag searching all open elements would take an hour


def test_a_text_is_scored_by_itself():
    texts = ["the cat the", "a b a", "", None, "x", "the cat the", "a b a b a b " * 50]
    together = text_statistics(pa.array(texts))
    for other in (texts[::-1], texts[3:] + texts[:3]):
        rows = {text: row for text, row in zip(other, text_statistics(pa.array(other)).tolist())}
        assert [rows[text] for text in texts] == together.tolist()
    assert [text_statistics(pa.array([text], pa.string()))[0].tolist() for text in texts] == together.tolist()


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", "<article>t</article>", "y")], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "t"]
