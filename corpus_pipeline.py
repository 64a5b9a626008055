"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the corpus directory, which also
holds the labels and the benchmark. All stages but the last preserve their input columns.
Documents without text pass every filter, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import bpe, toxicity
from caseload.llm.corpus import read_table, read_tokenizer_file
from caseload.llm.decontamination import flag_contamination
from caseload.llm.jaccard_join import JaccardJoin
from caseload.llm.line_dedup import drop_boilerplate_lines
from caseload.llm.queries import BPE_FILE
from caseload.operators.frames import filter_without_pushdown
from caseload.storage import scratch


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the toxicity grammar on the corpus labels and drop the documents it flags."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_dfs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents left blank as a result.

    Duplicate documents count as one page, so they reach the deduplication stage intact and one
    of them is retained. `n_chars` is recomputed for modified texts.
    """
    packed_df = _pack_rows(docs, "source", "text")
    cleaned_df = drop_boilerplate_lines(
        packed_df, host_column="source", copies_count_once=True
    )
    filtered_df = filter_without_pushdown(
        cleaned_df, r"n_lines_removed = 0 OR text RLIKE '\\S'"
    )
    n_chars = F.expr("if(n_lines_removed = 0, doc.n_chars, length(text))")
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or reparameterised."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(_pack_rows(docs, "doc_id", "text"), benchmark_df)
    return flagged_df.filter("NOT contaminated").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and `round_trips` (whether the ids decode back to the text)."""
    tokenizer = bpe.ByteBpe.from_json(read_tokenizer_file(spark, BPE_FILE))
    decoded_df = bpe.round_trip(docs, tokenizer, decoded_column="round_trips")
    return decoded_df.withColumn(
        "round_trips", F.expr("round_trips = coalesce(text, '')")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch.create_temp_folder(spark, name)
        docs = scratch.materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir is not None:
            scratch.delete_if_temporary(previous_dir)
        previous_dir = stage_dir
    return docs


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a struct, so added columns cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("doc"))
