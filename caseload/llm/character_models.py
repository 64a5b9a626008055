"""Per-language Kneser-Ney models, held in memory when small and backed by a table otherwise.

Both implementations are built from a table with the count `n` of each `ngram` in each `lang`. They
use the full table and produce the same cross-entropies.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.batches import (
    Columns,
    arrow_schema,
    release_memory,
    to_arrow_table,
    with_computed_columns,
)
from caseload.llm.hashing import SortedHashIndex, mix
from caseload.llm.kneser_ney import (
    SYMBOL_BITS,
    ORDER,
    KneserNey,
    alphabet_size,
    character_ngrams,
    context_mask,
    estimate_discount,
)
from caseload.llm.parts import MessageSchema, TextPartitions
from caseload.operators.frames import aggregate
from caseload.storage.files import Location
from caseload.storage.scratch import materialize_with_count, materialize_with_metrics

# Builds output columns from a (text, language) matrix of bits per character and the text lengths.
ScoreFn = Callable[[np.ndarray, np.ndarray], Columns]

_LOOKUP_REQUEST = MessageSchema(key=np.uint64)
_LOOKUP_RESPONSE = MessageSchema(
    key=np.uint64, language=np.int32, n=np.int64, followers=np.int32
)
_ENTRIES_PER_BUCKET = 1 << 19
# Taking a key modulo a large prime makes its bucket depend on every character.
_PRIME = 1_000_000_007


class InMemoryModels:
    """Models shipped in full to every task, so texts are scored without a shuffle."""

    def __init__(self, counts: DataFrame):
        table = counts.toArrow()
        ngrams = table["ngram"].to_numpy().view(np.uint64)
        n = table["n"].to_numpy()
        self.languages = sorted(table["lang"].unique().to_pylist())
        n_symbols = alphabet_size(ngrams)
        self._models = []
        for lang in self.languages:
            lang_mask = pc.equal(table["lang"], lang).to_numpy() & (n > 0)
            self._models.append(KneserNey(ngrams[lang_mask], n[lang_mask], n_symbols))

    def judged(
        self, docs: DataFrame, text_column: str, score_fn: ScoreFn, schema: str
    ) -> DataFrame:
        """Add the `schema` columns computed by `score_fn`, replacing any with the same name."""
        return with_computed_columns(
            docs,
            text_column,
            lambda texts: score_fn(*_cross_entropies(self._models, texts)),
            schema,
        )


class TableBackedModels:
    """Models of any size. Each text partition looks up the counts it needs in the table."""

    def __init__(
        self, counts: DataFrame, part_bytes: int, within: Location | None = None
    ):
        self._part_bytes = part_bytes
        self._within = within
        symbols_sql = (
            f"collect_set(shiftrightunsigned(ngram, {SYMBOL_BITS * (ORDER - 1)}))"
        )
        stats = aggregate(
            counts, [], langs="collect_set(lang)", size=f"size({symbols_sql})"
        ).first()
        self.languages = sorted(stats.langs)
        self._alphabet = stats.size + 1
        self._entries, self._n_entries = materialize_with_count(
            _entries(counts), within
        )

        ngrams = self._entries.filter("followers = 0")
        counts_of_counts = aggregate(
            ngrams, ["lang", "order"], once="count_if(n = 1)", twice="count_if(n = 2)"
        )
        self._discounts = np.zeros((len(self.languages), ORDER))
        for lang, order, n1, n2 in counts_of_counts.collect():
            self._discounts[self.languages.index(lang), order - 1] = estimate_discount(
                n1, n2
            )

    def judged(
        self, docs: DataFrame, text_column: str, score_fn: ScoreFn, schema: str
    ) -> DataFrame:
        """Add the `schema` columns computed by `score_fn`, replacing any with the same name."""
        discounts = self._discounts
        n_symbols = self._alphabet
        text = F.col(f"doc.{text_column}")
        keyed_docs = docs.select(
            F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")
        )
        keyed_docs, metrics = materialize_with_metrics(
            keyed_docs.withColumn("n_bytes", F.octet_length(text)),
            self._within,
            n_bytes="coalesce(sum(n_bytes), 0) + 16 * count(*)",
        )
        texts = keyed_docs.select("row", text.alias("text"))
        partitions = TextPartitions(
            texts, ["row"], metrics["n_bytes"], self._part_bytes
        )
        n_buckets = max(
            partitions.n_buckets, ceil(self._n_entries / _ENTRIES_PER_BUCKET)
        )

        def build_requests(partition_id: int, partition: pa.Table) -> Columns:
            ngrams = arrays.distinct(character_ngrams(partition["text"])[0])
            keys = arrays.distinct(np.concatenate(list(_keys(ngrams)), axis=None))
            return _LOOKUP_REQUEST.pack(
                partition_id, keys.view(np.int64) % _PRIME % n_buckets, keys
            )

        def score_partition(
            _: int, partition: pa.Table, partition_responses: pa.Table
        ) -> Columns:
            _, keys, lang_ids, n, followers = _LOOKUP_RESPONSE.unpack(
                partition_responses
            )
            models = []
            for lang_id, lang_discounts in enumerate(discounts):
                mask = lang_ids == lang_id
                models.append(
                    _PartialModel(
                        keys[mask], n[mask], followers[mask], lang_discounts, n_symbols
                    )
                )
            return partition["row"], *score_fn(
                *_cross_entropies(models, partition["text"])
            )

        responses = self._answers(
            partitions.ask(build_requests, _LOOKUP_REQUEST.schema), n_buckets
        )
        scores = partitions.with_answers(
            responses, score_partition, f"row long, {schema}"
        )
        columns = {name: F.col("doc")[name] for name in docs.columns}
        columns |= {name: F.col(name) for name in arrow_schema(schema).names}
        scored_docs = keyed_docs.join(scores, "row")
        return scored_docs.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def _answers(self, requests: DataFrame, n_buckets: int) -> DataFrame:
        """For each key a partition requests, return its entry in every language that has one."""
        languages = pa.array(self.languages, pa.string())
        response_schema = arrow_schema(_LOOKUP_RESPONSE.schema)

        def look_up(bucket, bucket_requests, bucket_entries):
            senders, requested_keys = _LOOKUP_REQUEST.unpack(bucket_requests)
            bucket_entries, requested_keys = bucket_entries.sort_by(
                "key"
            ), requested_keys.view(np.int64)
            keys, n, followers = (
                bucket_entries[name].to_numpy() for name in ("key", "n", "followers")
            )
            lang_ids = pc.index_in(bucket_entries["lang"], languages).to_numpy()
            starts = keys.searchsorted(requested_keys)
            n_matches = keys.searchsorted(requested_keys, "right") - starts
            match_idx = arrays.concat_ranges(starts, n_matches)
            values = (
                column[match_idx]
                for column in (keys.view(np.uint64), lang_ids, n, followers)
            )
            packed = _LOOKUP_RESPONSE.pack(
                bucket[0].as_py(), np.repeat(senders, n_matches), *values
            )
            release_memory()
            return to_arrow_table(packed, response_schema)

        entries = self._entries.selectExpr(
            "*", f"pmod(key, {_PRIME}) % {n_buckets} AS bucket"
        )
        cogrouped = requests.groupBy("recipient").cogroup(entries.groupBy("bucket"))
        return cogrouped.applyInArrow(look_up, _LOOKUP_RESPONSE.schema)


class _PartialModel:
    """One language's entries requested by a partition, with the full model's discounts."""

    def __init__(
        self,
        keys: np.ndarray,
        n: np.ndarray,
        followers: np.ndarray,
        discounts: np.ndarray,
        n_symbols: int,
    ):
        self._known = SortedHashIndex(mix(keys))
        self._n = np.append(n, 0)
        self._followers = followers
        self._discounts = discounts
        self._uniform = 1 / n_symbols

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probability = np.full(len(ngrams), self._uniform)
        for discount, (suffix_keys, context_keys) in zip(
            self._discounts, _keys(ngrams), strict=True
        ):
            context_idx = self._known.find(mix(context_keys))
            seen = np.flatnonzero(context_idx >= 0)
            totals = self._n[context_idx[seen]]
            followers = self._followers[context_idx[seen]]
            counts = self._n[self._known.find(mix(suffix_keys[seen]))]
            probability[seen] *= discount * followers / totals
            probability[seen] += np.maximum(counts - discount, 0) / totals
        return probability


def _cross_entropies(
    models: Sequence[KneserNey | _PartialModel], texts: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, language) matrix of bits per character, and each text's character count."""
    ngrams, offsets = character_ngrams(texts)
    unique_ngrams, inverse_idx = arrays.factorize(ngrams)
    bits = np.zeros((len(texts), len(models)))
    for lang_id, model in enumerate(models):
        surprisal = -np.log2(model.probabilities(unique_ngrams))
        bits[:, lang_id] = arrays.segment_sums(surprisal.take(inverse_idx), offsets)
    lengths = np.diff(offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _tags(order: int) -> tuple[int, int]:
    """Return the tag bits for the n-gram keys and the context keys of the given order.

    Only a full-order n-gram uses the highest character position. All other keys store a control
    character there, which never occurs in an n-gram, so keys cannot collide.
    """
    shift = SYMBOL_BITS * (ORDER - 1)
    return (0 if order == ORDER else 2 * order) << shift, (2 * order + 1) << shift


def _keys(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of the n-gram suffixes and of their contexts, lowest order first."""
    for order in range(1, ORDER + 1):
        suffixes, (ngram_tag, context_tag) = ngrams >> SYMBOL_BITS * (
            ORDER - order
        ), _tags(order)
        yield suffixes | ngram_tag, suffixes & context_mask(order) | context_tag


def _entries(counts: DataFrame) -> DataFrame:
    """Build the lookup table of n-gram counts, context totals and `followers` for every order."""
    counts, tables = counts.filter("n > 0"), []
    for order in range(ORDER, 0, -1):
        ngram_tag, context_tag = _tags(order)
        ngrams = counts.selectExpr(
            "lang", f"ngram | {ngram_tag} AS key", "n", "0L AS followers"
        )
        contexts = counts.selectExpr(
            "*", f"(ngram & {context_mask(order)}) | {context_tag} AS key"
        )
        contexts = aggregate(
            contexts, ["lang", "key"], n="sum(n)", followers="count(*)"
        )
        tables.append(ngrams.unionByName(contexts).withColumn("order", F.lit(order)))
        # Lower orders use continuation counts: the number of distinct preceding characters.
        lower_order = counts.withColumn(
            "ngram", F.shiftrightunsigned("ngram", SYMBOL_BITS)
        )
        counts = aggregate(lower_order, ["lang", "ngram"], n="count(*)")
    return reduce(DataFrame.unionByName, tables)
