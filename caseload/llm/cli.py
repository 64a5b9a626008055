"""Run one corpus operator on a Parquet table and write the result to a new table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.llm import bpe, toxicity
from caseload.llm.decontamination import flag_contamination
from caseload.llm.jaccard_join import SIMILARITY_PERCENT, JaccardJoin
from caseload.llm.language_id import fit_language_identifier, identify_language
from caseload.llm.line_dedup import BOILERPLATE_RATIO, drop_boilerplate_lines
from caseload.llm.lm_scoring import score_texts, train_language_model
from caseload.llm.neighbours import N_NEIGHBOURS, NeighbourIndex
from caseload.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from caseload.llm.token_counts import UnigramCounter, count_tokens
from caseload.session import get_session
from caseload.storage.files import Location


class Commands:
    """CLI subcommands, each applying one operator to the `--input` table."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark, self._options = spark, options
        self._rows = self._read(options.input)

    def drop_boilerplate(self) -> DataFrame:
        """Remove boilerplate lines repeated across a host's pages."""
        host_column = self._options.host_column
        ratio = self._options.ratio
        return drop_boilerplate_lines(
            self._rows, host_column, ratio=ratio, copies_count_once=True
        )

    def drop_near_duplicates(self) -> DataFrame:
        """Keep one document from each cluster of exact and near duplicates."""
        return JaccardJoin(self._rows, percent=self._options.percent).deduplicated()

    def cut_repeats(self) -> DataFrame:
        """Remove passages that also appear in an earlier document."""
        return remove_repeated_passages(self._rows, self._options.window_words)

    def score_toxicity(self) -> DataFrame:
        """Score each text's toxicity using the English grammar or one fitted to labels."""
        model = toxicity.ToxicityModel()
        if self._options.labels:
            model = toxicity.fit_toxicity(self._rows, self._read(self._options.labels))
        return toxicity.score_toxicity(self._rows, model)

    def identify_language(self) -> DataFrame:
        """Identify each text's language using a model trained on examples."""
        identifier = fit_language_identifier(self._read(self._options.examples))
        return identify_language(self._rows, identifier)

    def count_tokens(self) -> DataFrame:
        """Add each text's token count using a SentencePiece unigram vocabulary."""
        return count_tokens(
            self._rows, UnigramCounter.from_sentencepiece(self._tokenizer())
        )

    def encode(self) -> DataFrame:
        """Add each text's byte-level BPE token ids."""
        return bpe.encode(self._rows, bpe.ByteBpe.from_json(self._tokenizer()))

    def decode(self) -> DataFrame:
        """Add the text decoded from each row's token ids."""
        return bpe.decode(self._rows, bpe.ByteBpe.from_json(self._tokenizer()))

    def flag_leaks(self) -> DataFrame:
        """Flag documents that contain a benchmark item."""
        return flag_contamination(self._rows, self._read(self._options.benchmark))

    def score_texts(self) -> DataFrame:
        """Compute each text's log probability under a language model trained on examples."""
        return score_texts(
            self._rows, train_language_model(self._read(self._options.examples))
        )

    def find_neighbours(self) -> DataFrame:
        """Find the nearest neighbours of each query embedding."""
        index = NeighbourIndex(self._rows, k=self._options.neighbours)
        return index.search(self._read(self._options.queries))

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.parquet(path)

    def _tokenizer(self) -> bytes:
        return Location(self._spark, self._options.tokenizer).read_bytes()


_OPTIONS = {
    "input": {
        "required": True,
        "help": "table of doc_id and text, or of vec_id and embedding",
    },
    "out": {
        "required": True,
        "help": "folder for the result, which must not exist yet",
    },
    "host-column": {"default": "host", "help": "the column that names a page's site"},
    "ratio": {
        "type": float,
        "default": BOILERPLATE_RATIO,
        "help": "share of a site's pages",
    },
    "percent": {
        "type": int,
        "default": SIMILARITY_PERCENT,
        "help": "least Jaccard similarity",
    },
    "window-words": {
        "type": int,
        "default": WINDOW_WORDS,
        "help": "shortest passage to cut",
    },
    "labels": {"help": "table of doc_id and toxic, for some of the input's documents"},
    "examples": {
        "required": True,
        "help": "table of texts to learn from; languages need lang",
    },
    "tokenizer": {"required": True, "help": "the tokenizer's file"},
    "benchmark": {"required": True, "help": "table of item_id and text"},
    "queries": {"required": True, "help": "table of vec_id and embedding"},
    "neighbours": {
        "type": int,
        "default": N_NEIGHBOURS,
        "help": "how many to find per query",
    },
}

_COMMAND_OPTIONS = {
    Commands.drop_boilerplate: "host-column ratio",
    Commands.drop_near_duplicates: "percent",
    Commands.cut_repeats: "window-words",
    Commands.score_toxicity: "labels",
    Commands.identify_language: "examples",
    Commands.count_tokens: "tokenizer",
    Commands.encode: "tokenizer",
    Commands.decode: "tokenizer",
    Commands.flag_leaks: "benchmark",
    Commands.score_texts: "examples",
    Commands.find_neighbours: "queries neighbours",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseload.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in ("input", "out", *options.split()):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = get_session()
    if Location(spark, options.out).exists():
        parser.error(f"{options.out} exists already")
    options.command(Commands(spark, options)).write.parquet(options.out)
