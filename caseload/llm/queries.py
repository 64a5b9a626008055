"""Queries that run each corpus operator with production parameters on a full table in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import bpe, toxicity
from caseload.llm.corpus import in_fold, read_table, read_tokenizer_file
from caseload.llm.decontamination import flag_contamination
from caseload.llm.jaccard_join import JaccardJoin
from caseload.llm.language_id import fit_language_identifier, identify_language
from caseload.llm.line_dedup import drop_boilerplate_lines
from caseload.llm.lm_scoring import score_texts, train_language_model
from caseload.llm.neighbours import NeighbourIndex
from caseload.llm.substring_dedup import remove_repeated_passages
from caseload.llm.token_counts import UnigramCounter, count_tokens
from caseload.llm.web_pages import extract_host, extract_visible_text

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated across its host."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate_lines(pages)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).groups()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar fitted with a third of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "worst_clause",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, of=4)
    return identify_language(
        docs, fit_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "cross_entropy",
        "rejected",
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the SentencePiece model as a unigram vocabulary."""
    model = read_tokenizer_file(spark, PIECES_FILE, tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents")
    return count_tokens(docs, UnigramCounter.from_sentencepiece(model)).select(
        "doc_id", "n_tokens"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    tokenizer = bpe.ByteBpe.from_json(
        read_tokenizer_file(spark, BPE_FILE, tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination and list the matching items for each document."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability, holding out a seventh of the corpus from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex(embeddings).search(embeddings.filter("vec_id % 100 = 0"))
