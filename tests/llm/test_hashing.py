import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm.batches import KeyCounter, slice_by_size
from caseload.llm.hashing import SortedHashIndex, Words
from tests.llm.made_up import split_words

examples = settings(deadline=None, derandomize=True, database=None)


@examples
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=60)))
def test_words_match_regex_split_without_hash_collisions(texts):
    words = Words(pa.array(texts, pa.string()))
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_hash_depends_on_every_byte_of_long_words():
    variants = ["a" * i + "b" + "a" * (n - i) for n in range(50) for i in range(n + 1)]
    assert len(set(Words(pa.array(variants)).hashes)) == len(variants)


@examples
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_sorted_hash_index_matches_linear_search(keys, extra_keys):
    lookup_keys = [*keys, *extra_keys, 0, 2**64 - 1]
    actual = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert actual.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_slice_by_size_covers_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "c" * 30, "", "de", "fg"])
    assert slice_by_size(texts, size=10) == [slice(0, 3), slice(3, 6)]


def test_key_counter_accumulates_across_batches():
    counter = KeyCounter()
    for keys in ([], [7, 3, 7], [3, 9]):
        counter.add(np.array(keys, np.uint64))
    assert dict(zip(counter.keys, counter.counts)) == {3: 2, 7: 2, 9: 1}
