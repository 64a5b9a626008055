"""Detect benchmark items in documents, including copies with different numbers, names or units.

Texts are normalized to templates that replace these words with typed placeholders, and sliding
windows over the templates are joined by hash. A match counts only if its slots are substituted
consistently: values repeated in the item must repeat in the document, and distinct values must
stay distinct. Windows are also compared verbatim, which catches copies whose names can no longer
be recognized from capitalization.

Uses only Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.bloom_filter import possibly_among
from caseload.operators.broadcasts import BROADCAST_THRESHOLD_BYTES, broadcast_if_small
from caseload.operators.frames import aggregate
from caseload.operators.skew import SALT_SET_AGGREGATE, join_salted, with_salt
from caseload.storage.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 8
MIN_MATCHED_WORDS = 13
MIN_CONSISTENCY = 0.8

# An alignment or item with fewer fixed words than this is too generic to identify a match.
_MIN_FIXED_WORDS = 4

# Spelled-out numbers.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)

# Units of length, mass, volume, time and money, as symbols and as names that take a plural.
_UNIT_SYMBOLS = (
    "mm cm m km ft foot feet inch inches mph mg g kg lb lbs oz ml l percent % $ € £ ¥"
)
_UNIT_NAMES = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile gram kilogram ton ounce pound milliliter liter litre gallon cup second minute hour day
    week month year cent dollar euro degree""".split()
)
_UNITS = [*_UNIT_SYMBOLS.split(), *_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES)]

# Words that are capitalized because they start a sentence, and are never treated as names.
_SENTENCE_STARTERS = """a after an and as at before but by each every find for from he her his how i if in it
    its of on she so that the their then there these they this to we what when where which who why
    with you""".split()

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[%$€£¥]"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    min_matched_words: int = MIN_MATCHED_WORDS,
    min_consistency: float = MIN_CONSISTENCY,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Flag documents that contain all or part of an item from `benchmark` (`item_id`, `text`).

    A document contains an item if consistent matches cover `min_matched_words` of the item's words,
    or all of a shorter item. Case and punctuation are ignored. Consistency is the number of distinct
    slot values, on the side that has fewer, divided by the number of distinct value pairs. A match
    with substituted values needs four fixed words (not numbers, names or units) at any position.

    Returns all input rows and columns plus four columns, which replace any with the same name:
    `contaminated`, the sorted `item_ids`, `coverage` (the largest fraction of an item matched) and
    `reparameterised` (whether an item matched with substituted values). Each row is evaluated on
    its own text, even if its id is null or duplicated; null and empty texts are never flagged.
    Items with a null id or fewer than four words are ignored.

    The benchmark's windows are broadcast if they fit in `broadcast_bytes`. Otherwise only a Bloom
    filter is broadcast, so both paths avoid shuffling the windows of clean text.
    """
    items = _canonicalize(
        benchmark.filter("item_id IS NOT NULL").select("item_id", "text").distinct(),
        "item_id",
        F.xxhash64("text").alias("wording"),
    )
    index, metrics = materialize_with_metrics(
        _item_windows(items, window_words),
        n_bytes="coalesce(sum(128 + 2 * octet_length(array_join(item_values, '        '))), 0)",
        widths="collect_set(width)",
    )

    row_key = [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")]
    texts = _canonicalize(
        docs.select(*row_key, F.col(text_column).alias("text")), "id", "version"
    )
    windows = _document_windows(texts, sorted(metrics["widths"]) or [window_words])
    if metrics["n_bytes"] <= broadcast_bytes:
        matches = windows.join(F.broadcast(index), "window")
    else:
        matches = _join_large_index(windows, index)
    contamination = _aggregate_contamination(
        _consistent_alignments(matches, min_consistency), min_matched_words
    )
    contamination = broadcast_if_small(
        contamination, "96 + 16 * size(item_ids)", limit=broadcast_bytes
    )

    keyed_docs = docs.select(F.struct("*").alias("doc"), *row_key)
    join_condition = keyed_docs.id.eqNullSafe(contamination.id) & (
        keyed_docs.version == contamination.version
    )
    columns = {name: F.col("doc")[name] for name in docs.columns} | {
        "contaminated": F.col("item_ids").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "reparameterised": F.coalesce("reparameterised", F.lit(False)),
    }
    joined = keyed_docs.join(contamination, join_condition, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _placeholder_or_word(written: Column, folded: Column) -> Column:
    is_name = (
        (written != folded)
        & ~folded.isin(_SENTENCE_STARTERS)
        & written.rlike(r"^\p{Lu}\p{Ll}")
    )
    is_numeral = F.ascii(folded).between(ord("0"), ord("9"))
    return (
        F.when(is_numeral | folded.isin(_NUMBER_WORDS), "<number>")
        .when(folded.isin(_UNITS), "<unit>")
        .when(is_name, "<name>")
        .otherwise(folded)
    )


def _canonicalize(texts: DataFrame, *key_columns: Column | str) -> DataFrame:
    """Tokenize each text into lowercase `words` and a `template` with one entry per word."""
    tokenized = texts.select(
        *key_columns,
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("written"),
    )
    lowercased = tokenized.withColumn(
        "words", F.transform("written", lambda word: F.lower(word))
    )
    template = F.zip_with("written", "words", _placeholder_or_word)
    return lowercased.withColumn("template", template).drop("written")


def _window_hash(array_column: str, width: int) -> str:
    """Build SQL that hashes `width` elements from index `place`, ignoring any out of bounds."""
    return f"xxhash64({', '.join(f'get({array_column}, place + {offset})' for offset in range(width))})"


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Hash every item window, both verbatim and as a template. A short item is a single window."""
    windows = items.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {width}, 0))) AS place"
    ).selectExpr("*", f"slice(template, place + 1, {width}) AS slots")
    # Skip the template hash for items with too few fixed words, as no alignment could have enough.
    has_enough_fixed_words = f"size(filter(template, slot -> NOT startswith(slot, '<'))) >= {_MIN_FIXED_WORDS}"
    verbatim_hash = _window_hash("words", width)
    template_hash = _window_hash("template", width)
    return windows.filter(f"size(words) >= {_MIN_FIXED_WORDS}").selectExpr(
        f"explode(array_distinct(array({verbatim_hash}, if({has_enough_fixed_words}, {template_hash}, {verbatim_hash})))) window",
        "item_id",
        "wording",
        "size(words) AS item_words",
        "place AS item_place",
        "size(slots) AS width",
        "slots",
        f"slice(words, place + 1, {width}) AS item_values",
    )


def _document_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    hashes = (
        _window_hash(column, width)
        for width in widths
        for column in ("words", "template")
    )
    windows = texts.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {min(widths)}, 0))) AS place"
    )
    return windows.selectExpr(
        "id",
        "version",
        "place",
        f"slice(words, place + 1, {max(widths)}) AS doc_values",
        f"explode(array({', '.join(hashes)})) AS window",
    )


def _join_large_index(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join windows to the index, shuffling only those that pass a Bloom filter.

    The join is salted to handle skew, since one passage may appear in most documents.
    """
    candidates = materialize(
        with_salt(possibly_among(windows, index, "window"), "id, version, place")
    )
    items = aggregate(candidates, ["window"], **SALT_SET_AGGREGATE).join(
        index, "window"
    )
    return join_salted(candidates, items, ["window"])


def _consistent_alignments(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Group matches into alignments by item and document offset, and check slot consistency.

    If an alignment has inconsistent substitutions or too few fixed words across its windows, only
    its verbatim matches count.
    """
    # Only the matches are shuffled; all later aggregations group within a document.
    aligned_words = matches.repartition("id", "version").selectExpr(
        "*",
        "place - item_place AS shift",
        "slice(doc_values, 1, width) = item_values AS is_verbatim",
        "posexplode(slots) AS (step, slot)",
    )
    value_pair = "struct(item_values[step] AS in_item, doc_values[step] AS in_doc)"
    alignments = aggregate(
        aligned_words,
        ["id", "version", "item_id", "wording", "item_words", "shift"],
        covered="collect_set(item_place + step)",
        verbatim="collect_set(if(is_verbatim, item_place + step, NULL))",
        fixed="collect_set(if(startswith(slot, '<'), NULL, item_place + step))",
        fillings=f"collect_set(if(startswith(slot, '<'), {value_pair}, NULL))",
    )
    n_item_values, n_doc_values = (
        F.size(F.array_distinct(f"fillings.{side}")) for side in ("in_item", "in_doc")
    )
    is_consistent = F.least(n_item_values, n_doc_values) >= min_consistency * F.size(
        "fillings"
    )
    is_accepted = is_consistent & (F.size("fixed") >= _MIN_FIXED_WORDS)
    has_substitution = F.exists(
        "fillings", lambda value_pair: value_pair.in_item != value_pair.in_doc
    )
    covered = F.when(is_accepted, F.col("covered")).otherwise(F.col("verbatim"))
    return alignments.withColumns(
        {"covered": covered, "refilled": is_accepted & has_substitution}
    )


def _aggregate_contamination(
    alignments: DataFrame, min_matched_words: int
) -> DataFrame:
    per_item = aggregate(
        alignments.selectExpr("*", "explode(covered) AS item_word"),
        ["id", "version", "item_id", "wording", "item_words"],
        matched="count(DISTINCT item_word)",
        refilled="any(refilled)",
    )
    return aggregate(
        per_item.filter(f"matched >= least(item_words, {min_matched_words:d})"),
        ["id", "version"],
        item_ids="array_sort(collect_set(item_id))",
        coverage="max(matched / item_words)",
        reparameterised="any(refilled)",
    )
