"""Ready-made jobs ``job(spark, folder)`` over the tables ``documents``, ``pages``, ``labels``,
``embeddings`` and ``benchmark``, with the parameters used in production.

Each job runs one operator of this package over its whole table and derives compact columns,
such as digests, from the operator's result.
"""

from __future__ import annotations

import os
import secrets
import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import collocations, conversation_trie, decontaminate, embedding_dedup, line_dedup
from fleetspark.llm import marked_words, packing, pii, simhash, substring_dedup, token_rollup, toxicity, url_reputation
from fleetspark.llm.work import Workspace
from fleetspark.tables import read_table, run_dir

#: Rules that take precedence over the reputation of a page's host.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Documents with this toxicity score or a higher one are rejected.
TOXIC = 0.7


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page.

    The number that ends a URL's path names the document made from the page; the
    quality label of that document, where there is one, is the page's outcome.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    host, path = url_reputation.url_parts(F.col("url"))
    number = F.regexp_extract(path, r"/(\d{1,18})(?:\.html?)?/?\z", 1)
    made = pages.select(host.alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    verdicts = url_reputation.judge_pages(pages, made.join(labels, "doc_id"), URL_RULES)
    return verdicts.withColumnRenamed("id", "page_id")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens, with a checksum in place of their tokens."""
    return piece_digests(packing.pack(read_table(spark, base_dir, "documents")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))

    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens",
        F.col("sequence").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, radius=2)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def substring_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = substring_dedup.drop_repeated_substrings(read_table(spark, base_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_runs(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.Classifier:
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(docs, labels.select(F.col("doc_id").alias("id"), "toxic"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, base_dir, "documents")
    scores = toxicity.toxicity(docs, toxicity_classifier(spark, docs, base_dir))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, with up to a fifth of its words edited."""
    found = decontaminate.find_benchmark_texts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the environment variable ``PII_KEY``, which keeps surrogates the same from
    run to run.  Without it every run draws a secret key of its own and forgets it.
    """
    key = os.environ["PII_KEY"].encode() if os.environ.get("PII_KEY") else secrets.token_bytes(32)
    return pii.pseudonymised(read_table(spark, base_dir, "documents"), key).withColumnRenamed("id", "doc_id")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens by source, language and tokenizer version, after toxic documents were taken down.

    The first batch inserts all documents; the second removes those labelled toxic.
    """
    counts = token_rollup.token_counts(read_table(spark, base_dir, "documents"), "byte_bpe_50k")
    counts = Workspace(spark, "token-counts").save(counts, "counts")
    toxic = read_table(spark, base_dir, "labels").where("toxic = 1").select(F.col("doc_id").alias("id"))
    rollup = token_rollup.Rollup(spark, run_dir(spark, "token-rollup"))
    rollup.commit("inserts", token_rollup.net_change(inserted=counts))
    rollup.commit("takedowns", token_rollup.net_change(deleted=counts.join(toxic, "id", "left_semi")))
    return rollup.totals()


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    groups = embedding_dedup.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), least=0.98)
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def ranked_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language of the documents."""
    found = collocations.collocations(read_table(spark, base_dir, "documents"), longest=3, least=10, covered=50)
    return collocations.best_ranked(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def piece_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded with the SentencePiece vocabulary and decoded again, as digests."""

    @F.arrow_udf("binary")
    def packed(ids: pa.Array) -> pa.Array:
        return pa.array([i.values.to_numpy().astype("<u4").tobytes() for i in ids], pa.binary())

    tokens = marked_words.encode(read_table(spark, base_dir, "documents"), check=True)
    return tokens.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(packed("ids"), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared or single beginning of the conversations, with a digest of those that end there."""
    trie = conversation_trie.prefix_trie(turns, conversations)
    nodes = trie.nodes.join(conversation_trie.end_digests(trie.ends), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
