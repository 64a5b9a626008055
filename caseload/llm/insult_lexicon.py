"""Learn a lexicon of insult words and stems from labelled texts in any language."""

import heapq
from collections.abc import Collection
from math import fsum, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.abuse_grammar import TermList, tokenize
from caseload.llm.batches import Columns, to_list_array, with_computed_columns
from caseload.llm.hashing import mix
from caseload.operators.frames import aggregate
from caseload.storage.files import Location
from caseload.storage.scratch import materialize_with_metrics

_STEM_LENGTHS = range(4, 9)
# Expected fraction of an insult's occurrences that are in toxic texts.
_MIN_PURITY = 0.95
# Log-likelihood ratio (nats) above what the best of a few hundred thousand benign terms would get.
_MIN_EVIDENCE = 11.0
_INSULTS_THAT_EXPLAIN = 2
_VOTES_OF_EXPLAINED_TEXT = 4


def learn_insults(
    examples: DataFrame, known_terms: Collection[str], work_dir: Location
) -> list[str]:
    """Return insult terms beyond `known_terms` that explain the `toxic` rows of a bounded sample.

    Terms are selected greedily, highest purity first. A text with two insults counts as explained:
    its candidate terms then share at most four votes, and texts with the same insults are weighted
    as one. Otherwise every rare word in a heavily duplicated toxic text would become an insult.
    """
    tokenized = with_computed_columns(
        examples, "text", _distinct_words, "words array<string>"
    )
    word_counts, totals = materialize_with_metrics(
        aggregate(
            tokenized.select("toxic", F.explode_outer("words").alias("word")),
            ["word"],
            in_toxic="count_if(toxic)",
            in_clean="count_if(NOT toxic)",
        ),
        work_dir,
        in_toxic="sum(in_toxic)",
        in_clean="sum(in_clean)",
    )
    if not (totals["in_toxic"] and totals["in_clean"]):
        return []
    base_rate = totals["in_toxic"] / sum(totals.values())
    toxic_weight = log(_MIN_PURITY / base_rate)
    clean_weight = log((1 - _MIN_PURITY) / (1 - base_rate))

    stems = (
        f"if(length(word) >= {n}, concat(left(word, {n}), '*'), NULL)"
        for n in _STEM_LENGTHS
    )
    terms = aggregate(
        word_counts.selectExpr(
            "*", f"explode(array(word, {', '.join(stems)})) AS term"
        ).dropna(),
        ["term"],
        evidence=f"{toxic_weight}D * sum(in_toxic) + {clean_weight}D * sum(in_clean)",
        in_clean="sum(in_clean)",
    )
    candidates = terms.filter(F.col("evidence") >= _MIN_EVIDENCE)
    clean_counts = dict(candidates.select("term", "in_clean").collect())
    support = _Support(
        examples.filter("toxic"), TermList(list({*known_terms, *clean_counts}))
    )
    for term in known_terms:
        support.accept(term)

    learned_terms = []
    queue = [(-1.0, -len(term.rstrip("*")), term) for term in clean_counts]
    heapq.heapify(queue)
    while queue:
        _, specificity, term = heapq.heappop(queue)
        votes, n_texts = support.votes(term)
        if (
            n_texts < 2
            or toxic_weight * votes + clean_weight * clean_counts[term] < _MIN_EVIDENCE
        ):
            continue
        entry = (-votes / (votes + clean_counts[term] + 3), specificity, term)
        if queue and entry > queue[0]:
            heapq.heappush(queue, entry)
        else:
            support.accept(term)
            learned_terms.append(term)
    return learned_terms


def _distinct_words(texts: pa.Array, only: TermList | None = None) -> Columns:
    tokens, offsets = tokenize(texts)
    occurrences = arrays.distinct(
        arrays.offsets_to_segment_ids(offsets) << 32 | tokens.indices.to_numpy()
    )
    if only is not None:
        occurrences = occurrences[
            only.find(tokens.dictionary)[occurrences & 0xFFFFFFFF] >= 0
        ]
    words = tokens.dictionary.take(occurrences & 0xFFFFFFFF)
    return [
        to_list_array(words, (occurrences >> 32).searchsorted(np.arange(len(offsets))))
    ]


class _Support:
    """Occurrences of candidate terms in toxic texts, counting each word form once per text."""

    def __init__(self, toxic: DataFrame, terms: TermList):
        matched = with_computed_columns(
            toxic,
            "text",
            lambda texts: _distinct_words(texts, terms),
            "words array<string>",
        )
        words = matched.select("words").toArrow()["words"].combine_chunks()
        self._text_of = pc.list_parent_indices(words).to_numpy()
        self._is_insult = np.zeros(len(self._text_of), bool)
        self._n_insults = np.zeros(len(words), np.int64)
        form_ids = words.flatten().dictionary_encode().indices.to_numpy()
        self._form_hashes = mix(form_ids.astype(np.uint64) + 1)
        self._insult_hashes = np.zeros(len(words), np.uint64)
        self._shares = _VOTES_OF_EXPLAINED_TEXT / np.bincount(self._text_of).clip(
            min=_VOTES_OF_EXPLAINED_TEXT
        )

        matches = [
            ids.fill_null(-1).to_numpy() for ids in terms.all_matches(words.flatten())
        ]
        pairs = [ids.astype(np.int64) << 32 | np.arange(len(ids)) for ids in matches]
        pairs = arrays.distinct(
            np.concatenate([packed[packed >= 0] for packed in pairs])
        )
        bounds = (pairs >> 32).searchsorted(np.arange(1, len(terms.terms)))
        self._uses = dict(
            zip(terms.terms, np.split(pairs & 0xFFFFFFFF, bounds), strict=False)
        )

    def accept(self, term: str) -> None:
        """Mark all occurrences of `term` as insults."""
        occurrences = self._new_uses(term)
        np.add.at(self._n_insults, self._text_of[occurrences], 1)
        np.add.at(
            self._insult_hashes,
            self._text_of[occurrences],
            self._form_hashes[occurrences],
        )
        self._is_insult[occurrences] = True

    def votes(self, term: str) -> tuple[float, int]:
        """Return the total weight and distinct text count of the unmarked occurrences of `term`."""
        text_ids = self._text_of[self._new_uses(term)]
        explained = text_ids[self._n_insults[text_ids] >= _INSULTS_THAT_EXPLAIN]
        _, group_ids = np.unique(self._insult_hashes[explained], return_inverse=True)
        discounted = fsum(self._shares[explained] / np.bincount(group_ids)[group_ids])
        return len(text_ids) - len(explained) + discounted, int(
            arrays.run_starts(text_ids).sum()
        )

    def _new_uses(self, term: str) -> np.ndarray:
        return self._uses[term][~self._is_insult[self._uses[term]]]
