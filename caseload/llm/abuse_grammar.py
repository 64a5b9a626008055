"""A pattern grammar for detecting abusive clauses, composed of five finite-state transducers.

A lexicon maps each word to a tag. Given a clause's tags, the insult and threat transducers emit
attacks, and the target, negation and reported-speech transducers weight them. "You idiot",
"you are not an idiot" and "she said you are an idiot" match the same word with different weights.
"""

import unicodedata
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm import arrays
from caseload.llm.batches import as_strings, to_binary_array
from caseload.llm.characters import CharacterTable, code_points
from caseload.llm.transducers import ONE, ArcTable, Transducer, Weight, compose

# English seed words for the grammar, grouped by tag and written without apostrophes.
_WORDS_BY_TAG = {
    "insult": """idiot idiots idiotic moron morons imbecile fool fools stupid dumb loser losers
        pathetic worthless disgusting scum scumbag jerk bastard asshole bitch cretin vermin""",
    "violence": "kill murder hurt stab shoot strangle punch beat burn destroy",
    "intent": "will ill shall gonna going wanna",
    "target": "you your youre yourself yourselves yall",
    "negation": "not no never nobody dont doesnt didnt isnt arent wasnt werent wont wouldnt",
    "report": "said says called calls wrote claimed claims quoted reported shouted told",
    "break": ". ! ? ; but",
}
ENGLISH_LEXICON = {
    word: tag for tag, words in _WORDS_BY_TAG.items() for word in words.split()
} | {"\n": "break"}

# Weight factors and their initial values before fitting.
FACTORS = {"threat": 1.2, "aimed": 2.0, "negated": 0.2, "reported": 0.3}

_INTENT_WINDOW = 3
_NEGATION_WINDOW = 4


def _insult_transition(state: None, tag: str) -> tuple[None, str, Weight]:
    return state, "attack" if tag == "insult" else tag, ONE


def _threat_transition(reach: int, tag: str) -> tuple[int, str, Weight]:
    if tag == "violence" and reach:
        return 0, "attack", Weight({"threat"})
    return _INTENT_WINDOW if tag == "intent" else max(reach - 1, 0), tag, ONE


def _target_transition(addressed: bool, tag: str) -> tuple[bool, str, Weight]:
    return addressed or tag == "target", tag, ONE


def _negation_transition(reach: int, tag: str) -> tuple[int, str, Weight]:
    if tag == "attack" and reach:
        return reach, tag, Weight({"negated"})
    return _NEGATION_WINDOW if tag == "negation" else max(reach - 1, 0), tag, ONE


def _reported_speech_transition(quoting: bool, tag: str) -> tuple[bool, str, Weight]:
    weight = Weight({"reported"}) if quoting and tag == "attack" else ONE
    return quoting or tag == "report", tag, weight


_CASCADE = (
    Transducer(None, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(
        False,
        _target_transition,
        lambda addressed: Weight({"aimed"}) if addressed else ONE,
    ),
    Transducer(0, _negation_transition),
    Transducer(False, _reported_speech_transition),
)
GRAMMAR = ArcTable(reduce(compose, _CASCADE), [*_WORDS_BY_TAG, "word"])

_GAP, _APOSTROPHE, _LETTER, _MARK = range(4)


def _classify_character(character: str) -> int:
    if character in ".!?;\n":
        return _MARK
    if character in "'’":
        return _APOSTROPHE
    return _LETTER if unicodedata.category(character)[0] in "LM" else _GAP


_CHARACTER_CLASSES = CharacterTable(_classify_character)


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase words and clause delimiters; return tokens and per-text offsets."""
    lines = [f"{text.lower()}\n" for text in as_strings(texts)]
    char_codes = code_points("".join(lines))
    char_classes = _CHARACTER_CLASSES[char_codes]
    prev_classes = np.roll(char_classes, 1)
    continues_word = (prev_classes == _LETTER) | (prev_classes == _APOSTROPHE) & (
        np.roll(char_classes, 2) == _LETTER
    )
    is_token_start = (char_classes == _MARK) | (
        char_classes == _LETTER
    ) & ~continues_word

    is_token_char = char_classes >= _LETTER
    data = np.frombuffer(
        char_codes[is_token_char].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.append(
        np.flatnonzero(data & 0xC0 != 0x80)[is_token_start[is_token_char]], len(data)
    )
    tokens = (
        to_binary_array(data, byte_offsets).view(pa.large_string()).dictionary_encode()
    )
    text_offsets = arrays.lengths_to_offsets([len(line) for line in lines])
    return tokens, np.flatnonzero(is_token_start).searchsorted(text_offsets)


class TermList:
    """A list of exact-match words and prefix-match stems, the latter marked by a trailing `*`."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self._words = pa.array(terms, pa.large_string())
        stems = [term[:-1] if term.endswith("*") else "" for term in terms]
        self._stems = pa.array(stems, pa.large_string())
        self._stem_lengths = sorted({len(stem) for stem in stems if stem}, reverse=True)

    def all_matches(self, words: pa.Array) -> Iterator[pa.Array]:
        """Yield term indices for `words`: exact matches, then prefix matches per stem length."""
        yield pc.index_in(words, self._words)
        for length in self._stem_lengths:
            yield pc.index_in(pc.utf8_slice_codeunits(words, 0, length), self._stems)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of the most specific term matching each word, or -1 if none matches."""
        return pc.coalesce(*self.all_matches(words)).fill_null(-1).to_numpy()


class Clause(NamedTuple):
    """A clause matched by the grammar, with the term and weight of each attack in it."""

    text: str
    attacks: list[tuple[str, Weight]]


class ClauseMatcher:
    """Matches clauses against the grammar, using a lexicon that maps words and stems to tags."""

    def __init__(self, lexicon: Mapping[str, str]):
        self._terms = TermList(list(lexicon))
        self._tags = np.array([*lexicon.values(), "word"])

    def match(self, texts: pa.Array) -> tuple[list[list[Clause]], np.ndarray]:
        """Return the distinct matched clauses and the token count for each text."""
        tokens, offsets = tokenize(texts)
        term_ids = self._terms.find(tokens.dictionary)[tokens.indices.to_numpy()]
        is_clause_end = (self._tags == "break")[term_ids]
        is_clause_end[offsets[1:] - 1] = True
        ends = np.flatnonzero(is_clause_end)
        starts = np.append(0, ends + 1)

        # Only insult and violence tags can emit an attack, so skip clauses that have neither.
        triggers = np.flatnonzero(np.isin(self._tags, ("insult", "violence"))[term_ids])
        clauses_by_text: list[dict[str, Clause]] = [{} for _ in range(len(texts))]
        for clause_id in arrays.distinct(ends.searchsorted(triggers)):
            span = slice(starts[clause_id], ends[clause_id])
            if matches := GRAMMAR.find(self._tags[term_ids[span]].tolist(), "attack"):
                text = " ".join(tokens[span].dictionary_decode().to_pylist())
                attacks = [
                    (self._terms.terms[term_ids[span][index]], weight)
                    for index, weight in matches
                ]
                clauses_by_text[offsets.searchsorted(span.start, "right") - 1][text] = (
                    Clause(text, attacks)
                )
        return [list(clauses.values()) for clauses in clauses_by_text], np.diff(offsets)
