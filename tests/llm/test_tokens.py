"""Token operators against the public tokenizer libraries, on small and odd texts."""

import base64
import io
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
import zstandard
from tokenizers import Tokenizer

from fixturecast.llm.byte_codec import SPLIT_PATTERN, ByteVocabulary, PrefixTokens, decode_ids, encode_texts
from fixturecast.llm.packing import Piece, SequenceLimits, SequencePacker, pack_texts
from fixturecast.llm.token_counts import count_tokens
from fixturecast.llm.token_files import TokenFileReader, TokenFileWriter, open_token_files, read_token_files, write_token_files

random.seed(5)
# Made-up texts: empty, blank, long without blanks, other scripts, and special tokens as plain text.
TEXTS = [None, "", " ", "a  b ", "\n\nx\t y", "é é ﬁ ①", "<s> x</s><|endoftext|>y", "a\xa0b　c", "a ▁b", "ab" * 3000, "中文 日本語 𝔘"]
TEXTS += ["".join(random.choice("abcdeBÀ 's<|\n\t  123é中1") for _ in range(random.randint(0, 80))) for _ in range(300)]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(n, text, "clash") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def word_ids() -> list[list[int]]:
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    return [x.ids for x in library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_counts_match_the_library(texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(texts, path("piece_bpe_32k.model")).collect()}
    assert got == {n: (len((t or "").encode()), len(library.encode(t or ""))) for n, t in enumerate(TEXTS)}
    assert count_tokens(texts.limit(0), path("piece_bpe_32k.model")).count() == 0


def test_encoding_matches_the_library_and_decodes_to_the_text(texts):
    ranks_file = path("byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(texts, ranks_file), ranks_file).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_appends_and_edits_equal_a_new_encoding():
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = ByteVocabulary(file.read())
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choice("thequickbrown ") for _ in range(n)).encode()
    grown = PrefixTokens(vocabulary, letters(700))
    for _ in range(40):
        grown.append(letters(draw.randint(0, 9)))
        start = draw.randint(0, len(grown.data))
        worked_out = grown.replace(start, min(len(grown.data), start + draw.randint(0, 5)), letters(draw.randint(0, 5)))
        assert grown.ids() == PrefixTokens(vocabulary, grown.data).ids()
        assert worked_out <= 5 + 4 * vocabulary.longest or start + worked_out == len(grown.data)


def test_packing_keeps_every_token_once_and_every_limit(spark, texts):
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=40, open_pieces=16)
    prompts = texts.withColumn("prompt", texts.text.substr(1, 20))
    rows = pack_texts(prompts, path("word_bpe_49k.json"), 1, limits, prompt_column="prompt").collect()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    encode = lambda text: library.encode(text or "", add_special_tokens=False).ids
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for n, text in enumerate(TEXTS):
        own = sorted(pieces[n], key=lambda r: r.start)
        joined = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert joined == encode((text or "")[:20]) + encode(text) + [1]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) <= 64 and len(own) <= 5 and sum(r.loss_tokens for r in own) <= 40


def test_packing_leaves_little_room():
    packer, draw = SequencePacker(SequenceLimits(tokens=128, segments=20, loss_tokens=128)), random.Random(1)
    done = []
    for n in range(3000):
        size = draw.randint(1, 300)
        done += packer.add(Piece(n, 0, np.zeros(size, "<u4"), size, 0))
    sizes = [sum(len(p.ids) for p in sequence) for sequence in [*done, *packer.finish()]]
    assert sum(128 - s for s in sizes if s & (s - 1)) < 0.01 * sum(sizes)


def test_token_files_round_trip(spark, texts, scratch):
    repeated = texts.unionByName(texts.where("doc_id = 5")).unionByName(spark.createDataFrame([(None, "no id", "")], texts.schema))
    files = write_token_files(repeated, scratch, path("word_bpe_49k.json"), end_id=2)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    expected = word_ids()
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(TEXTS)), 5])]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert all(np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id] + [2] for r in rows[1:])
    wanted = open_token_files(files, spark.createDataFrame([(7,), (9,), (10**6,)], "doc_id long")).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in wanted} == {n: expected[n] + [2] for n in (7, 9)}


def test_a_damaged_frame_is_noticed_and_others_still_open():
    file = io.BytesIO()
    writer = TokenFileWriter(file)
    for n in range(3):
        writer.add(n, np.arange(100 * n, 100 * n + 500, dtype=np.uint32))
    writer.finish()
    data = bytearray(file.getvalue())
    assert len(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()) == 3 * 2000 + 24
    data[int(TokenFileReader(io.BytesIO(data)).starts[1]) + 60] ^= 255  # damaged on purpose
    reader = TokenFileReader(io.BytesIO(data))
    assert reader.tokens(2)[0] == 200
    with pytest.raises(zstandard.ZstdError):
        reader.tokens(1)
