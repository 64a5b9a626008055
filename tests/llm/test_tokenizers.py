import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from caseload.llm import bpe
from caseload.llm.queries import BPE_FILE, PIECES_FILE
from caseload.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df

TEXT_FRAGMENTS = [
    *"'sStmd aa1٣½.!=-\n\t\r\x0b\x1c\x85\xa0 　é日😀́\x00▁࢏\U000323b0",
    *(
        "  ",
        "'re",
        "'ve",
        "'ll",
        " the",
        "ing",
        "====",
        "<|endoftext|>",
        "<|",
        "<0x41>",
    ),
]


def random_texts(seed, fragments=TEXT_FRAGMENTS, count=3_000):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def read_tokenizer_file(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def reference_unigram_counter(scores, byte_fallback):
    # The tokenizers library matches reserved tokens like ordinary pieces, so give them the lowest score.
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback)]
    vocabulary = [
        *((piece, min(scores.values())) for piece in reserved),
        *scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))
    space_normalizers = [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(space_normalizers)
    return lambda texts: [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.fixture(scope="module")
def byte_bpe():
    return bpe.ByteBpe.from_json(read_tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def library_bpe():
    return Tokenizer.from_buffer(read_tokenizer_file(BPE_FILE))


def test_bpe_encode_matches_reference_and_round_trips(spark, byte_bpe, library_bpe):
    docs_df = make_df(
        spark, [(None, text) for text in random_texts(1) + EDGE_CASE_TEXTS * 2]
    )
    docs_df = docs_df.selectExpr("*", "'old' AS token_ids", "'old' AS decoded")
    result = bpe.decode(bpe.encode(docs_df, byte_bpe), byte_bpe).collect()
    assert len(result) == 3_000 + 2 * len(EDGE_CASE_TEXTS)
    for row in result:
        assert (
            row.token_ids
            == library_bpe.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), row.text or "")


@pytest.mark.parametrize(
    "texts", [[None], [""], ["'"], [" "], ["<|endoftext|>"], ["a'", "s"]]
)
def test_bpe_handles_batch_boundaries(byte_bpe, library_bpe, texts):
    ids = byte_bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_bpe.encode(text or "").ids for text in texts]


def test_bpe_decode_matches_reference_for_arbitrary_ids(byte_bpe, library_bpe):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50_256, 99_999], k=rng.randint(0, 9))
        for _ in range(2_000)
    ]
    expected = library_bpe.decode_batch(id_lists, skip_special_tokens=False)
    ids = pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))
    assert byte_bpe.decode(ids) == [*expected, "", "a"]


def test_forces_splits_only_at_byte_pairs_absent_from_all_tokens():
    vocabulary = dict(
        enumerate([*(bytes([byte]) for byte in range(256)), b"ab", b"abc"])
    )
    tokenizer = bpe.ByteBpe(vocabulary, [(b"a", b"b"), (b"ab", b"c")], {})
    split_mask = tokenizer.forced_cuts(np.frombuffer(b"abcbcab", np.uint8))
    assert np.flatnonzero(split_mask).tolist() == [0, 3, 5]
    assert tokenizer.encode(pa.array(["abcbcab"])).to_pylist() == [[257, 98, 99, 256]]


def test_rejects_unsupported_bpe_config():
    spec = json.loads(read_tokenizer_file(BPE_FILE)) | {"normalizer": {"type": "NFC"}}
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.from_json(json.dumps(spec))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(4))
def test_unigram_counts_match_reference_with_ties_and_unknown_characters(
    seed, byte_fallback
):
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("abcé", k=rng.randint(2, 4))) for _ in range(40)]
    pieces += [f"▁{piece}" for piece in pieces[:8]] + ["▁", "▁▁", "a", "b"]
    scores = {piece: -float(rng.randint(1, 4)) for piece in pieces}
    texts = random_texts(seed, "aaabbbcé日  ▁") + EDGE_CASE_TEXTS[:7]
    texts += ["".join(rng.choices("aabbcé日", k=2_000)) for _ in range(5)]
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == reference_unigram_counter(scores, byte_fallback)(texts)


def test_breaks_score_ties_by_longest_final_piece():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "▁ab": -3.0, "bc": -2.0}
    assert UnigramCounter(scores, False).count(pa.array(["abc", "ab"])).tolist() == [
        3,
        1,
    ]
    assert UnigramCounter(scores, False).count(pa.array([None, ""])).tolist() == [0, 0]


def test_unigram_counts_match_reference_with_sentencepiece_vocabulary(spark):
    model_proto = read_tokenizer_file(PIECES_FILE)
    processor = SentencePieceProcessor(model_proto=model_proto)
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(259, len(processor))
    }
    docs_df = make_df(
        spark, [(1, text) for text in random_texts(5, count=500) + EDGE_CASE_TEXTS]
    )
    counter = UnigramCounter.from_sentencepiece(model_proto)
    result = count_tokens(
        docs_df.selectExpr("*", "'old' AS n_tokens"), counter
    ).collect()
    expected = reference_unigram_counter(scores, byte_fallback=True)(
        row.text for row in result
    )
    assert [row.n_tokens for row in result] == expected
