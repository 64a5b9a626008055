"""Byte-level BPE encoding and decoding, with texts split at guaranteed token boundaries.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can
span them, so the text can be split between them without changing the result. These boundaries,
together with the pre-tokenizer's, yield short independent fragments. All fragments in a batch are
merged with vectorized array operations, and their tokens are concatenated.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from caseload.llm import arrays
from caseload.llm.batches import (
    Columns,
    as_strings,
    to_binary_array,
    to_list_array,
    with_computed_columns,
)
from caseload.llm.characters import CharacterTable, code_points
from caseload.llm.hashing import MULTIPLIER, SortedHashIndex

# The byte-level pre-tokenizer splits text into runs of one class, and splits off contractions.
_CHARACTER_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}", r"\S")
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Unprintable bytes use code points above 255."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    unprintable = (byte for byte in range(256) if byte not in printable)
    remapped = {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    return {chr(byte): byte for byte in printable} | remapped


class ByteBpe:
    """A byte-level BPE tokenizer built from tokens by id, ranked merges and special tokens."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        ids = {token: token_id for token_id, token in tokens.items()}
        rules = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._ranks = SortedHashIndex(_pair_keys(rules[:, 0], rules[:, 1]))
        self._merged = rules[:, 2].copy()
        self._specials = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_text = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._classes = CharacterTable(_classify_character)

        id_to_bytes = {
            **tokens,
            **{token_id: text.encode() for text, token_id in special_tokens.items()},
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        rank_by_token = np.full(len(self._spellings), -1)
        rank_by_token[self._merged] = np.arange(len(rules))
        if (rank_by_token[rules[:, :2]] > np.arange(len(rules))[:, None]).any():
            raise ValueError("a merge ranks before one that makes its parts")

        self._joinable = np.zeros((256, 256), bool)
        for pair in {
            token[pos : pos + 2] for token in ids for pos in range(len(token) - 1)
        }:
            self._joinable[pair[0], pair[1]] = True

    @classmethod
    def from_json(cls, text: str | bytes) -> "ByteBpe":
        """Load a Hugging Face `tokenizer.json`. Truncation and padding settings are ignored."""
        spec = json.loads(text)
        _require_plain_byte_bpe(spec)
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return bytes(map(alphabet.__getitem__, token))

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        vocabulary = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        tokens = {
            i: to_bytes(token)
            for token, i in vocabulary.items()
            if token not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return cls(
            tokens, [(to_bytes(a), to_bytes(b)) for a, b in pairs], special_tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Duplicate fragments are encoded only once."""
        # Each text splits into segments that alternate between ordinary text and special tokens.
        segments_by_text = [
            self._special_text.split(text) for text in as_strings(texts)
        ]
        segments = [segment for text in segments_by_text for segment in text]
        batch_text = "".join(segments)
        data = np.frombuffer(batch_text.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        segment_offsets = arrays.lengths_to_offsets(
            [len(segment) for segment in segments]
        )

        codepoints = code_points(batch_text)
        is_boundary = np.append(self.forced_cuts(data), True)
        is_boundary[
            byte_offsets[
                _find_pretoken_boundaries(
                    codepoints, self._classes[codepoints], segment_offsets
                )
            ]
        ] = True
        for i, segment in enumerate(segments):
            if segment in self._specials:
                is_boundary[
                    byte_offsets[segment_offsets[i]]
                    + 1 : byte_offsets[segment_offsets[i + 1]]
                ] = False

        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        text_offsets = byte_offsets[
            segment_offsets[
                arrays.lengths_to_offsets([len(text) for text in segments_by_text])
            ]
        ]
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[boundaries.searchsorted(text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return as_strings(pc.binary_join(to_list_array(token_bytes, offsets), b""))

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes that cannot merge with the previous byte, so must start a token."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        offsets = arrays.lengths_to_offsets(pc.binary_length(fragments).to_numpy())
        data = np.frombuffer(fragments.buffers()[2], np.uint8, offsets[-1])
        ids_by_byte = self._merge(
            self._byte_ids[data],
            arrays.run_starts(arrays.offsets_to_segment_ids(offsets)),
        )
        for special_token, token_id in self._specials.items():
            if (
                fragment_idx := pc.index(fragments, special_token.encode()).as_py()
            ) >= 0:
                ids_by_byte[offsets[fragment_idx] : offsets[fragment_idx + 1]] = -1
                ids_by_byte[offsets[fragment_idx]] = token_id
        is_token_start = ids_by_byte >= 0
        return to_list_array(
            ids_by_byte[is_token_start],
            arrays.lengths_to_offsets(is_token_start)[offsets],
        )

    def _merge(self, tokens: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Apply merges per fragment and return the id of the token starting at each byte, or -1.

        Each iteration applies every fragment's best-ranked merge and drops finished fragments.
        """
        ids_by_byte = tokens.copy()
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks = self._rank_after(tokens, is_boundary, positions)
        while len(tokens):
            starts = np.flatnonzero(is_boundary)
            best_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(tokens))
            )
            is_active = best_ranks != _NO_MERGE
            left_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == best_ranks))
            )
            tokens[left_idx] = ids_by_byte[positions[left_idx]] = self._merged[
                ranks[left_idx]
            ]
            ids_by_byte[positions[left_idx + 1]] = -1
            is_active[left_idx + 1] = False
            ranks[left_idx] = ranks[np.maximum(left_idx - 1, 0)] = -1

            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            is_boundary = is_boundary[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_after(tokens, is_boundary, stale)
        return ids_by_byte

    def _rank_after(
        self, tokens: np.ndarray, is_boundary: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each token at `left_idx` with the next one in its fragment."""
        ranks = self._ranks.find(
            _pair_keys(tokens[left_idx], tokens.take(left_idx + 1, mode="wrap"))
        )
        ranks[(ranks < 0) | is_boundary.take(left_idx + 1, mode="wrap")] = _NO_MERGE
        return ranks.astype(np.int32)


@cache
def _build_class_normalizers() -> list[normalizers.Replace]:
    return [
        normalizers.Replace(Regex(pattern), "") for pattern in _CHARACTER_CLASS_PATTERNS
    ]


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    return [
        normalizer.normalize_str(character) for normalizer in _build_class_normalizers()
    ].index("")


def _find_pretoken_boundaries(
    codepoints: np.ndarray, classes: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return the pre-tokenizer's split offsets for text segments starting at `segment_offsets`."""
    is_segment_boundary = np.zeros(len(codepoints) + 1, bool)
    is_segment_boundary[segment_offsets] = True
    is_boundary = is_segment_boundary | np.append(arrays.run_starts(classes), True)

    # Split off the last whitespace character before other text; a plain space prefixes that text.
    is_whitespace = classes == 0
    last_whitespace_idx = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_boundary[1:-1]
    )
    is_boundary[last_whitespace_idx] = True
    is_boundary[last_whitespace_idx + 1] = codepoints[last_whitespace_idx] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary[:-1] & (codepoints == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.uint64) << 32 | right_ids.astype(np.uint64)) * MULTIPLIER


def _drop_overlapping_merges(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run of consecutive positions (e.g. `aaaa`), leftmost first."""
    indices = np.arange(len(left_idx))
    run_start = np.maximum.accumulate(indices * arrays.run_starts(left_idx - indices))
    return left_idx[(indices - run_start) & 1 == 0]


def _require_plain_byte_bpe(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or affixes is supported"
        )


def encode(docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text") -> DataFrame:
    """Add `token_ids` and `n_tokens` for each text, replacing existing columns with those names.

    No special tokens are added, but any that appear literally in a text map to their ids. Null and
    empty texts have no tokens. Rows, including duplicates, are encoded independently with no shuffle.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return ids, pc.list_value_length(ids)

    return with_computed_columns(
        docs, text_column, encode_batch, "token_ids array<int>, n_tokens long"
    )


def decode(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into `decoded`, replacing an existing column with that name.

    Special tokens decode to their literal text. Null lists, null ids and unknown ids produce no
    text, and invalid UTF-8 bytes produce U+FFFD.
    """
    return with_computed_columns(
        df, ids_column, lambda ids: [tokenizer.decode(ids)], "decoded string"
    )


def round_trip(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    decoded_column: str = "decoded",
) -> DataFrame:
    """Run `encode` and then `decode`, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return ids, pc.list_value_length(ids), tokenizer.decode(ids)

    schema = f"token_ids array<int>, n_tokens long, `{decoded_column}` string"
    return with_computed_columns(docs, text_column, round_trip_batch, schema)
