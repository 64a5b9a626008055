"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary matches. Viterbi then tracks only the best score and
token count at each position, so no backpointers or backtracking are needed. Pieces never cross word
boundaries, so each distinct word in a batch is processed once, vectorized across words.
"""

from collections.abc import Mapping
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from caseload.llm import arrays
from caseload.llm.batches import (
    Columns,
    as_bytes,
    as_strings,
    to_binary_array,
    to_list_array,
    with_computed_columns,
)
from caseload.llm.characters import code_points

_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
# With fewer than this many words remaining, a scalar loop is faster than vectorized operations.
_MIN_VECTORIZED_WORDS = 32


class _Matches(NamedTuple):
    """Lattice edges: pieces spanning from position `before` (exclusive) to `last` (inclusive).

    Each piece adds `score` to the path score and `gain` to a packed count. The packed count is
    twice the token count, plus one if the last token is an unknown that can still be extended.
    """

    before: np.ndarray
    last: np.ndarray
    score: np.ndarray
    gain: np.ndarray


class UnigramCounter:
    """Token counter for a unigram vocabulary of piece scores, where `▁` represents a space.

    Segmentation matches the unigram model in the tokenizers library. Texts are prefixed with `▁`
    and not otherwise normalized. The highest-scoring path is chosen, with ties broken by the
    longest final piece. An out-of-vocabulary character scores ten below the minimum piece score.
    With `byte_fallback` it counts as one token per UTF-8 byte; otherwise consecutive ones are
    fused into a single unknown token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        if any(" " in piece or _SPACE in piece.lstrip(_SPACE) for piece in scores):
            raise ValueError("pieces that reach across words are not supported")
        self._byte_fallback = byte_fallback
        self._scores = np.array(list(scores.values()), np.float64)
        self._lengths = np.array(list(map(len, scores)), np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(scores):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "UnigramCounter":
        """Build a counter from the regular pieces and scores of a serialized SentencePiece model."""
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(processor.is_byte, ids)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        encoded = [
            text and b" " + text.replace(_SPACE.encode(), b" ")
            for text in as_bytes(texts)
        ]
        text_offsets = arrays.lengths_to_offsets([len(text) for text in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        # Each word includes its leading spaces.
        is_boundary = np.append((data == 32) & arrays.run_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        counts = self._count_words(words.dictionary)[words.indices.to_numpy()]
        return arrays.segment_sums(counts, word_offsets.searchsorted(text_offsets))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        # Escape the spaces within words so that a plain space can serve as the delimiter.
        escaped = pc.replace_substring(words.cast(pa.binary()), b" ", _SPACE.encode())
        joined = as_strings(
            pc.binary_join(to_list_array(escaped, np.array([0, len(escaped)])), b" ")
        )[0]
        text = f" {joined} "
        char_codes = code_points(text)
        separators = np.flatnonzero(char_codes == 32)
        return _viterbi(self._matches(text, char_codes), separators)

    def _matches(self, text: str, char_codes: np.ndarray) -> _Matches:
        """Return all piece matches, plus a fallback match for each out-of-vocabulary character."""
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        last, piece_ids = hits[0::2], hits[1::2]
        lengths = self._lengths.take(piece_ids)
        known = (
            last - lengths,
            last,
            self._scores.take(piece_ids),
            np.full(len(last), 2, np.int8),
        )

        unmatched = char_codes != 32
        unmatched[last[lengths == 1]] = False
        last = np.flatnonzero(unmatched).astype(np.int32)
        n_bytes = np.searchsorted(_UTF8_LIMITS, char_codes[last], "right").astype(
            np.int8
        )
        gain = 2 * n_bytes if self._byte_fallback else np.full_like(n_bytes, 3)
        unknown = (
            last - 1,
            last,
            np.full(len(last), self._scores.min() - _UNKNOWN_PENALTY),
            gain,
        )
        return _Matches(*map(np.concatenate, zip(known, unknown, strict=True)))


def _viterbi(matches: _Matches, separators: np.ndarray) -> np.ndarray:
    """Return the best path's token count for each word between consecutive `separators`."""
    # Each step processes matches with the same length and end offset within their words. Longer
    # matches go first and are only replaced by a strictly higher score.
    lengths = matches.last - matches.before
    max_length = int(lengths.max(initial=1))
    offset_in_word = np.arange(separators[-1]) - np.repeat(
        separators[:-1], np.diff(separators)
    )
    step = offset_in_word.take(matches.last) * max_length - lengths
    step = step.astype(np.min_scalar_type(step.max(initial=0)))
    order = np.argsort(step, kind="stable")
    cutoff_offset = (
        np.sort(np.diff(separators))[-_MIN_VECTORIZED_WORDS]
        if len(separators) > _MIN_VECTORIZED_WORDS
        else 0
    )
    n_vectorized = np.count_nonzero(step < cutoff_offset * max_length)

    best_scores = np.full(separators[-1] + 1, -np.inf)
    packed_counts = np.zeros(separators[-1] + 1, np.int64)
    best_scores[separators] = 0.0
    step_starts = np.flatnonzero(arrays.run_starts(step[order[:n_vectorized]]))
    for start, end in pairwise([*step_starts, n_vectorized]):
        before, last, score, gain = (field.take(order[start:end]) for field in matches)
        score += best_scores.take(before)
        improved = np.flatnonzero(score > best_scores.take(last))
        last = last[improved]
        best_scores[last], packed_counts[last] = score[improved], _update_packed_count(
            packed_counts.take(before[improved]), gain[improved]
        )

    for before, last, score, gain in zip(
        *(field[order[n_vectorized:]] for field in matches)
    ):
        if best_scores[before] + score > best_scores[last]:
            best_scores[last], packed_counts[last] = best_scores[
                before
            ] + score, _update_packed_count(int(packed_counts[before]), int(gain))
    return packed_counts[separators[1:] - 1] >> 1


def _update_packed_count(
    packed_count: np.ndarray | int, gain: np.ndarray | int
) -> np.ndarray | int:
    return (packed_count & ~1) + gain - 2 * (packed_count & gain & 1)


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, text_column: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, replacing it if it exists.

    Null and empty texts have zero tokens. Every row is counted, including duplicates, without a
    shuffle.
    """

    def count_batch(texts: pa.Array) -> Columns:
        return [counter.count(texts)]

    return with_computed_columns(docs, text_column, count_batch, "n_tokens long")
