"""Token ids, token files and packing against the tokenizers library."""

import os
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing, token_files
from salesmart.llm.shared import shared_path
from salesmart.llm.tokens import WordEncoder


def library_ids(name, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name):
    own = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), most_bytes=60_000)
    rng = random.Random(3)
    letters = "ab  \n\t'sé.1\xa0\x1c\0<|>Σİ"
    texts = ["a  b", " \n x", "don't", "<|endoftext|> a", "日本語 x", "İi", "ΑΣ Σ", "x\u0301 e\u0301"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 15))) for _ in range(3000)]
    for text in texts:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_kept_words_take_bounded_memory():
    """Made-up texts without spaces, each a word of its own."""
    own = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_bytes=100_000)
    rng = random.Random(4)
    for n in (2000, 30):
        for _ in range(400):
            own.encode("".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(n)))
            kept = sum(sys.getsizeof(w) + sys.getsizeof(ids) for w, ids in own.words.items())
            assert kept < 150_000


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 301, dtype=np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == (301 * bits + 7) // 8
    for start, count in ((0, 301), (7, 100), (300, 1), (301, 0)):
        assert token_files.unpack_bits(packed, bits, start, count).tolist() == \
            ids[start:start + count].tolist()


def test_token_files_keep_order_and_ids(spark, odd_documents):
    path = shared_path(spark, "test-tokens")
    token_files.write_token_files(odd_documents, path, block_ids=5000)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 0, 0, *range(1, 10)]
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    at = 0
    for r in found:
        ids = library_ids("byte_bpe_50k.json", texts[r["doc_id"]])
        assert (r["start"], r["n_tokens"]) == (at, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        at += len(ids)


def test_no_documents_give_no_tokens(spark, no_documents):
    path = shared_path(spark, "test-tokens")
    token_files.write_token_files(no_documents, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(no_documents).count() == 0


def test_sum_of_squares_rule():
    levels = packing.SumOfSquares(10)
    assert levels.place(6) == (0, 0)
    # A second 6 would crowd level 6: 2 squared less 1 squared. It has no other place.
    assert levels.place(6) == (1, 0)
    # 4 fills one of the two sequences at level 6, which lowers the sum.
    assert levels.place(4) == (1, 6)
    # 3 opens level 3 or moves the last 6 to level 9, which keeps the sum.
    assert levels.place(3) == (0, 6)


def test_levels_are_those_with_the_least_sum_of_squares():
    rng, capacity = random.Random(2), 12
    levels, open_at = packing.SumOfSquares(capacity), {}

    def squares(fills):
        return sum(n * n for level, n in Counter(fills).items() if level < capacity)

    for _ in range(3000):
        length = rng.randint(1, capacity - 1)
        fills = list(open_at.values())
        sums = [squares([*fills, length])]
        for i, fill in enumerate(fills):
            if fill + length <= capacity:
                sums.append(squares([*fills[:i], fill + length, *fills[i + 1:]]))
        sequence, offset = levels.place(length)
        assert open_at.get(sequence, 0) == offset
        open_at[sequence] = offset + length
        assert squares(open_at.values()) == min(sums)
        if open_at[sequence] == capacity:
            del open_at[sequence]


def test_pieces_cover_every_token_once(odd_documents):
    found = packing.pack_documents(odd_documents, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    for row in odd_documents.dropDuplicates(["doc_id"]).collect():
        ids = library_ids("word_bpe_49k.json", row["text"])
        copies = 3 if row["doc_id"] == 0 else 1
        covered = np.zeros(len(ids), int)
        for r in by_doc[row["doc_id"]]:
            own = ids[r["start"]:r["start"] + r["length"]]
            assert r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4"))
            covered[r["start"]:r["start"] + r["length"]] += 1
        assert (covered == copies).all()


def test_little_padding():
    rng = random.Random(1)
    lengths = [min(9000, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(5000)]
    placed = list(packing.pack(((i, 0, n) for i, n in enumerate(lengths)), 4096))
    assert sum(p[2] for p in placed) == sum(lengths)
    sequences = len({p[3] for p in placed})
    assert sequences == -(-sum(lengths) // 4096)
    # Few documents are cut although every sequence but one is full.
    assert len(placed) < 1.1 * len(lengths)
