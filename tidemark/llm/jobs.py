"""Named jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, metric_tree, mixing, near_copies, periodic_runs, personal, quality, repeats, token_counts, url_rules, vector_links
from tidemark.llm.url_rules import Rule
from tidemark.session import read_table

# Hosts and paths that the crawl keeps or drops.
SITE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


# Texts with more tokens than this do not fit the training window.
WINDOW_TOKENS = 1024


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under SITE_RULES."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), SITE_RULES)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the text they decode to."""
    found = bpe.tokenize(read_table(spark, root, "documents"), tokenizer_file())
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the standard mix takes from every document."""
    return mixing.mix(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by trees fitted on the labelled ones that are not held out."""
    documents = read_table(spark, root, "documents")
    model = quality.fit_quality(documents, read_table(spark, root, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.find_personal(read_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        joined(personal.by_kind(F.concat("base", "found"))).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole 1024ths."""
    embeddings = read_table(spark, root, "embeddings").filter(metric_tree.usable(F.col("embedding")))
    whole = embeddings.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"))
    found = metric_tree.top_k(whole, whole.filter(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of links and component of every embedding; cosines of 0.95 and more link."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_links.link_vectors(vectors)
    return found.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of every document, named by its smallest id."""
    return near_copies.near_copies(read_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, with a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the training window."""
    found = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file(name="byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def run_report(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the text without repeats."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    rank = F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))
    found = periodic_runs.periodic_runs(documents).withColumn("top", F.array_min(rank))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.n")).alias("length"), "top.period",
        F.expr("(-1000 * top.n) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
